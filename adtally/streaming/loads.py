"""Streaming ingestion of feed records and product changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adtally.plans.loading.batches import line_validation_error
from adtally.plans.loading.core import assign_surrogate_keys
from adtally.plans.loading.feed import build_feed_appends
from adtally.sources.ledger import NEWEST, Ledger
from adtally.sources.schemas import PRODUCT_BATCHES
from adtally.sources.scratch import pin
from adtally.sources.warehouse import Append, Warehouse
from adtally.streaming.sink import MicroBatchUpdate, warehouse_sink

_VALUE_COLUMNS = ("product_name", "sale_price", "unit_cost")
_LAST_APPLIED_COLUMNS = ("last_batch_id", "last_line_no")

LIVE_PRODUCTS = Ledger(
    "live_products",
    {
        "product_id": None,
        "sku": None,
        **dict.fromkeys(
            (*_VALUE_COLUMNS, "created_at", *_LAST_APPLIED_COLUMNS), NEWEST
        ),
    },
)
PRODUCT_QUARANTINE = "live_products_quarantine"


def load_feed(records_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each valid feed record to the fact table exactly once and quarantine invalid records.

    Each micro-batch is validated against the campaigns and products in the warehouse at processing time.
    """
    return warehouse_sink(
        records_df,
        warehouse,
        "adset_feed",
        lambda batch_df: MicroBatchUpdate(build_feed_appends(warehouse, batch_df)),
    )


def maintain_catalogue(
    changes_df: DataFrame, warehouse: Warehouse, products_df: DataFrame
) -> DataStreamWriter:
    """Upsert each valid product change into a copy of `products_df` and quarantine invalid rows.

    Each product stores the batch ID and line number of its last applied change, so stale changes are ignored.
    """
    if not warehouse.has(LIVE_PRODUCTS.entries):
        initial_df = products_df.withColumns(
            dict.fromkeys(_LAST_APPLIED_COLUMNS, F.lit(None).cast("long"))
        )
        initial_write, initial_metadata = LIVE_PRODUCTS.add(warehouse, initial_df)
        warehouse.publish(initial_write, notes=initial_metadata)

    def build_update(batch_df: DataFrame) -> MicroBatchUpdate:
        valid_df = batch_df.filter(F.isnull("reason"))
        matched_df = warehouse.read(LIVE_PRODUCTS.entries).join(
            valid_df.select("sku").distinct(), "sku", "left_semi"
        )
        upserts_df = pin(
            _compute_product_upserts(LIVE_PRODUCTS.combine(matched_df), valid_df)
        )
        keyed_df, key_metadata = assign_surrogate_keys(
            warehouse,
            LIVE_PRODUCTS.entries,
            "product_id",
            upserts_df,
            list(_LAST_APPLIED_COLUMNS),
        )
        ledger_write, metadata = LIVE_PRODUCTS.add(warehouse, keyed_df)
        return MicroBatchUpdate(
            [
                ledger_write,
                Append(PRODUCT_QUARANTINE, batch_df.filter(F.isnotnull("reason"))),
            ],
            metadata | key_metadata,
        )

    validated_df = changes_df.withColumn(
        "reason", line_validation_error(PRODUCT_BATCHES)
    )
    return warehouse_sink(
        validated_df, warehouse, "catalogue", build_update, LIVE_PRODUCTS
    )


def _compute_product_upserts(
    products_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return the latest state of each inserted or updated product. New products have a null `product_id`."""
    renamed_df = changes_df.withColumnsRenamed(
        dict(zip(("batch_id", "line_no"), _LAST_APPLIED_COLUMNS))
    )
    latest_df = renamed_df.groupBy("sku").agg(
        F.max(F.struct(*_LAST_APPLIED_COLUMNS, *_VALUE_COLUMNS)).alias("line"),
        F.min("submitted_at").alias("first_seen"),
    )
    existing_df = products_df.select(
        "sku",
        "product_id",
        "created_at",
        F.struct(*_LAST_APPLIED_COLUMNS).alias("applied"),
    )
    return (
        latest_df.select("sku", "first_seen", "line.*")
        .join(existing_df, "sku", "left")
        .filter(
            F.isnull("applied.last_batch_id")
            | (F.struct(*_LAST_APPLIED_COLUMNS) > F.col("applied"))
        )
        .withColumn("created_at", F.coalesce("created_at", "first_seen"))
        .select(products_df.columns)
    )
