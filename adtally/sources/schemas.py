"""Table definitions: schemas, defaults and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from adtally.functions.numbers import AMOUNT_TYPE

BIGINT = LongType()
TEXT = StringType()
INSTANT = TimestampType()


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Constraints are enforced on load; reports do not rely on them."""

    name: str
    columns: Mapping[str, DataType]
    required: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    default_zero: tuple[str, ...] = ()
    default_now: tuple[str, ...] = ()
    id_column: str | None = None
    natural_key: str | None = None
    parents: tuple["TableSpec", ...] = field(default=(), repr=False)
    # An evenly distributed numeric or timestamp column used to partition JDBC reads across connections.
    split_column: str | None = None
    # Whether stored copies are partitioned by run.
    stored_by_run: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


AD_MEASURES = ("budget", "cpc", "aov", "clicks", "conversions", "impresions")
ADSET_KEYS = ("run_ts", "campaign_id", "adset_name", "product_id")
ADSET_MEASURES = (
    "budget",
    "cpc",
    "cvr",
    "aov",
    "clicks",
    "conversions",
    "revenue",
    "margin",
)

_ADSET_DIMENSION_FIELDS = {
    "run_ts": TEXT,
    "campaign_id": BIGINT,
    "adset_name": TEXT,
    "product_id": BIGINT,
    "sku": TEXT,
}
_PRODUCT_FIELDS = {
    "sku": TEXT,
    "product_name": TEXT,
    "sale_price": AMOUNT_TYPE,
    "unit_cost": AMOUNT_TYPE,
}
_CAMPAIGN_FIELDS = {"campaign_name": TEXT, "budget": AMOUNT_TYPE}
_BATCH_LINE_FIELDS = {"batch_id": BIGINT, "line_no": BIGINT}

CAMPAIGNS = TableSpec(
    "campaigns",
    {"campaign_id": BIGINT, **_CAMPAIGN_FIELDS, "created_at": INSTANT},
    required=("campaign_id", *_CAMPAIGN_FIELDS, "created_at"),
    default_zero=("budget",),
    default_now=("created_at",),
    id_column="campaign_id",
    natural_key="campaign_name",
    split_column="campaign_id",
)

PRODUCTS = TableSpec(
    "products",
    {"product_id": BIGINT, **_PRODUCT_FIELDS, "created_at": INSTANT},
    required=("product_id", *_PRODUCT_FIELDS, "created_at"),
    non_negative=("sale_price", "unit_cost"),
    default_now=("created_at",),
    id_column="product_id",
    natural_key="sku",
    split_column="product_id",
)

ADSET_FACTS = TableSpec(
    "adset_simulation",
    {
        **_ADSET_DIMENSION_FIELDS,
        **dict.fromkeys(ADSET_MEASURES, AMOUNT_TYPE),
        "created_at": INSTANT,
    },
    required=(*_ADSET_DIMENSION_FIELDS, *ADSET_MEASURES, "created_at"),
    default_zero=ADSET_MEASURES,
    default_now=("created_at",),
    parents=(CAMPAIGNS, PRODUCTS),
    split_column="created_at",
    stored_by_run=True,
)

LATEST_RUN_VIEW = "v_adset_sim_last"

# The misspelling `impresions` matches the source system.
AD_FACTS = TableSpec(
    "ad_simulation",
    {
        "ad_id": BIGINT,
        "run_ts": TEXT,
        "campaign_id": BIGINT,
        "adset_name": TEXT,
        "budget": AMOUNT_TYPE,
        "cpc": AMOUNT_TYPE,
        "aov": AMOUNT_TYPE,
        "clicks": AMOUNT_TYPE,
        "conversions": AMOUNT_TYPE,
        "category_id": BIGINT,
        "sku": TEXT,
        "impresions": AMOUNT_TYPE,
    },
    split_column="ad_id",
    stored_by_run=True,
)

SALES = TableSpec(
    "product_sales",
    {
        "sale_id": BIGINT,
        "product_id": BIGINT,
        "qty": BIGINT,
        "unit_price": AMOUNT_TYPE,
        "sold_at": INSTANT,
        "created_at": INSTANT,
    },
    split_column="sale_id",
)

ADSETS = TableSpec(
    "adsets",
    {
        "adset_id": BIGINT,
        "campaign_id": BIGINT,
        "adset_name": TEXT,
        "status": TEXT,
        "created_at": INSTANT,
    },
    split_column="adset_id",
)

ADSET_PRODUCTS = TableSpec(
    "adset_product", {"adset_id": BIGINT, "product_id": BIGINT}, split_column="adset_id"
)

SUPPLIERS = TableSpec(
    "suppliers",
    {
        "supplier_id": BIGINT,
        "supplier_name": TEXT,
        "city": TEXT,
        "lead_time_days": BIGINT,
        "created_at": INSTANT,
    },
)

CAMPAIGN_BATCHES = TableSpec(
    "campaign_batches",
    {**_BATCH_LINE_FIELDS, **_CAMPAIGN_FIELDS, "submitted_at": INSTANT},
    required=tuple(_CAMPAIGN_FIELDS),
    default_zero=CAMPAIGNS.default_zero,
    default_now=("submitted_at",),
    natural_key=CAMPAIGNS.natural_key,
    split_column="batch_id",
)

PRODUCT_BATCHES = TableSpec(
    "product_batches",
    {**_BATCH_LINE_FIELDS, **_PRODUCT_FIELDS, "submitted_at": INSTANT},
    required=tuple(_PRODUCT_FIELDS),
    non_negative=PRODUCTS.non_negative,
    default_now=("submitted_at",),
    natural_key=PRODUCTS.natural_key,
    split_column="batch_id",
)

ADSET_FEED = TableSpec(
    "adset_feed",
    {
        "record_id": BIGINT,
        **_ADSET_DIMENSION_FIELDS,
        "measures": TEXT,
        "sent_at": INSTANT,
    },
    required=("record_id", *_ADSET_DIMENSION_FIELDS, "measures", "sent_at"),
    split_column="record_id",
)

DELETE_REQUESTS = TableSpec(
    "delete_requests",
    {
        "request_id": BIGINT,
        "campaign_id": BIGINT,
        "product_id": BIGINT,
        "requested_at": INSTANT,
    },
    split_column="request_id",
)

PROPOSED_BUDGETS = TableSpec(
    "proposed_budgets",
    {
        "proposal_id": BIGINT,
        "ad_id": BIGINT,
        "new_budget": AMOUNT_TYPE,
        "proposed_at": INSTANT,
    },
    split_column="proposal_id",
)

TABLES = {
    spec.name: spec
    for spec in (
        CAMPAIGNS,
        PRODUCTS,
        ADSET_FACTS,
        AD_FACTS,
        SALES,
        ADSETS,
        ADSET_PRODUCTS,
        SUPPLIERS,
        CAMPAIGN_BATCHES,
        PRODUCT_BATCHES,
        ADSET_FEED,
        DELETE_REQUESTS,
        PROPOSED_BUDGETS,
    )
}
