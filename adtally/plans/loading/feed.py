"""Parse the ad-set feed, whose measures arrive as JSON strings, into fact rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import AMOUNT_TYPE
from adtally.functions.parsing import (
    decimal_number,
    json_fields,
    json_number,
    parse_amount,
)
from adtally.operators.constraints import any_null, conform_table
from adtally.operators.skew import join_dimension
from adtally.plans.adsets.rollups import clean_facts
from adtally.sources.schemas import ADSET_FACTS, ADSET_FEED, ADSET_MEASURES
from adtally.sources.scratch import pin
from adtally.sources.warehouse import Append, Warehouse

FEED_LOG = "adset_feed_log"
FEED_QUARANTINE = "adset_feed_quarantine"
LOADED = "loaded"


def parse_measures_lenient(records: DataFrame) -> DataFrame:
    """Parse the five measures used by the rollups, defaulting missing or non-numeric values to 0."""
    measure_names = ["budget", "revenue", "margin", "clicks", "conversions"]
    measure_columns = [
        decimal_number(_field(name)).alias(name) for name in measure_names
    ]
    return clean_facts(
        _with_json_fields(records, measure_names).select("record_id", *measure_columns)
    )


def validate_records(
    records: DataFrame, campaigns: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the eight parsed measures and a `status` to each record: its first validation error, or 'loaded'.

    Missing measures default to 0. Any measure that is present must be a number that fits `AMOUNT_TYPE`.
    """

    def parse_measure(name: str) -> Column:
        text = _field(name)
        return F.when(text.isNull(), F.lit(0).cast(AMOUNT_TYPE)).when(
            json_number(text).isNotNull(), parse_amount(text)
        )

    joined = records
    for parent, key in ((campaigns, "campaign_id"), (products, "product_id")):
        joined = join_dimension(
            joined,
            parent.select(key, F.lit(True).alias(f"known_{key}")),
            [key],
            keyed_like=records,
        )
    status = (
        F.when(any_null(ADSET_FEED.required), "null_value")
        .when(F.isnull("fields"), "malformed")
        .when(any_null(ADSET_MEASURES), "bad_measure")
        .when(F.isnull("known_campaign_id"), "unknown_campaign")
        .when(F.isnull("known_product_id"), "unknown_product")
        .otherwise(LOADED)
    )
    parsed = _with_json_fields(joined, ADSET_MEASURES).withColumns(
        {name: parse_measure(name) for name in ADSET_MEASURES}
    )
    return parsed.select(*records.columns, *ADSET_MEASURES, status.alias("status"))


def build_feed_appends(warehouse: Warehouse, records: DataFrame) -> list[Append]:
    """Build the appends that log each unprocessed record and route it to the fact or quarantine table.

    When published together, they ingest each `record_id` exactly once, even with duplicate or late deliveries.
    """
    campaigns, products = (
        warehouse.read(parent.name) for parent in ADSET_FACTS.parents
    )
    validated = pin(
        validate_records(
            _get_unprocessed_records(warehouse, records), campaigns, products
        )
    )
    is_loaded = F.col("status") == LOADED
    facts = conform_table(
        validated.filter(is_loaded).withColumnRenamed("sent_at", "created_at"),
        ADSET_FACTS,
    )
    control_amounts = [
        F.when(is_loaded, F.col(name)).alias(name) for name in ("budget", "revenue")
    ]
    return [
        Append(ADSET_FACTS.name, facts),
        Append(
            FEED_QUARANTINE,
            validated.filter(~is_loaded).select(*records.columns, "status"),
        ),
        Append(
            FEED_LOG,
            validated.select("record_id", "run_ts", "status", *control_amounts),
        ),
    ]


def _get_unprocessed_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Deduplicate the records by `record_id` and drop those already in the feed log.

    The log is unbounded, so it is first filtered to the incoming ids: a range predicate skips its older
    files, and a semi-join avoids shuffling the log when the incoming batch is small.
    """
    deduplicated = records.dropDuplicates(["record_id"])
    if not warehouse.has(FEED_LOG):
        return deduplicated
    incoming_ids = records.select("record_id")
    recent_log = warehouse.read(FEED_LOG).filter(
        F.col("record_id") >= incoming_ids.agg(F.min("record_id")).scalar()
    )
    return deduplicated.join(
        recent_log.join(incoming_ids.distinct(), "record_id", "left_semi"),
        "record_id",
        "left_anti",
    )


def _with_json_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    return records.withColumn("fields", json_fields(F.col("measures"), field_names))


def _field(name: str) -> Column:
    return F.col("fields")[name]
