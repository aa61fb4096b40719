"""Entry points for loads, deletes and data quality checks. Loads modify the warehouse, never the source."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.constraints import (
    find_foreign_key_violations,
    find_unique_violations,
    raise_on_violations,
    find_duplicate_keys,
)
from adtally.operators.prepare import union_all
from adtally.plans.loading import feed, findings, initial
from adtally.plans.loading.core import CORE_TABLES, ensure_core_tables, open_warehouse
from adtally.plans.loading.deletion import (
    apply_delete_requests,
    compute_deletion_impact,
)
from adtally.plans.loading.dimensions import (
    BATCH_SPECS_BY_TABLE,
    apply_batches,
    load_log_name,
)
from adtally.session import run_concurrently
from adtally.sources.schemas import (
    AD_FACTS,
    ADSET_FACTS,
    ADSET_FEED,
    CAMPAIGNS,
    DELETE_REQUESTS,
    PRODUCT_BATCHES,
    PRODUCTS,
    SALES,
    TableSpec,
)
from adtally.sources.scratch import short_lived_pins
from adtally.sources.tables import Source, has_table, scan_raw_table, scan_table
from adtally.sources.warehouse import Replace, Warehouse, create_empty_df

log = logging.getLogger(__name__)

FOREIGN_KEYS = (
    (ADSET_FACTS, CAMPAIGNS),
    (ADSET_FACTS, PRODUCTS),
    (AD_FACTS, CAMPAIGNS),
    (SALES, PRODUCTS),
)


def initial_warehouse_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load campaigns, products and facts into a new warehouse, quarantine invalid rows, and return a load summary."""
    tables = {spec.name: scan_table(spark, source, spec) for spec in CORE_TABLES}
    warehouse = Warehouse(spark, output)
    initial.load_core_tables(warehouse, tables)
    return initial.build_load_summary(warehouse, ensure_core_tables(warehouse))


def load_dimensions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Create the core tables, apply the campaign and product batches, and return the load log."""
    warehouse = _open_for_upserts(spark, source, output, CAMPAIGNS, PRODUCTS)
    ensure_core_tables(warehouse)
    apply_batches(
        warehouse,
        {
            table: _read_batch_lines(spark, source, spec)
            for table, spec in BATCH_SPECS_BY_TABLE.items()
        },
    )
    return union_all(
        warehouse.read(load_log_name(table)) for table in BATCH_SPECS_BY_TABLE
    )


def upsert_campaigns(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert campaigns by name, updating the budget of existing ones, and return the stored table."""
    return _run_upsert(spark, source, output, CAMPAIGNS)


def upsert_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert products by SKU, updating the name, price and cost of existing ones, and return the stored table."""
    return _run_upsert(spark, source, output, PRODUCTS)


def load_adset_runs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append valid feed records to the fact table, quarantine invalid ones, and return the fact table."""
    records = scan_table(spark, source, ADSET_FEED)
    warehouse = open_warehouse(spark, source, output, *CORE_TABLES)
    with short_lived_pins():
        warehouse.publish(*feed.build_feed_appends(warehouse, records))
    return warehouse.read(ADSET_FACTS.name)


def cascade_delete(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete the requested campaigns and products along with their facts, and return the remaining facts."""
    requests = scan_table(spark, source, DELETE_REQUESTS)
    warehouse = open_warehouse(spark, source, output, *CORE_TABLES)
    apply_delete_requests(warehouse, requests)
    return warehouse.read(ADSET_FACTS.name)


def preview_deletions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact count, spend and revenue that each requested deletion would remove."""
    parents = {
        spec.id_column: scan_table(spark, source, spec) for spec in ADSET_FACTS.parents
    }
    return compute_deletion_impact(
        parents,
        scan_table(spark, source, ADSET_FACTS),
        scan_table(spark, source, DELETE_REQUESTS),
    )


def coerce_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the feed's measures leniently, coercing non-numeric values to 0 and counts to integers."""
    return feed.parse_measures_lenient(scan_table(spark, source, ADSET_FEED))


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find every null in a required column of the pending batches."""
    return union_all(
        findings.find_null_values(scan_table(spark, source, spec), spec)
        for spec in BATCH_SPECS_BY_TABLE.values()
    )


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys: ad ids within a run, and campaign names or SKUs within a batch."""
    batches = {
        spec.name: scan_table(spark, source, spec)
        for spec in BATCH_SPECS_BY_TABLE.values()
    }
    return findings.key_repeats(scan_table(spark, source, AD_FACTS), batches)


def repeated_ad_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full rows of ads duplicated within a run, so the incorrect ones can be identified."""
    return find_unique_violations(
        scan_table(spark, source, AD_FACTS), ["run_ts", "ad_id"]
    )


def suggest_sku_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a product for each ad or batch line SKU that differs from the catalogue only in case or whitespace."""
    tables = {
        spec.name: scan_table(spark, source, spec)
        for spec in (AD_FACTS, PRODUCT_BATCHES)
    }
    return findings.find_sku_near_matches(tables, scan_table(spark, source, PRODUCTS))


def check_price_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find pending product batch lines with a negative price or cost."""
    return findings.find_negative_values(
        scan_table(spark, source, PRODUCT_BATCHES), PRODUCT_BATCHES
    )


def check_foreign_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the facts and sales that reference a missing campaign or product, and count them per missing id."""
    orphan_writes = {}
    for child, parent in FOREIGN_KEYS:
        orphans = find_foreign_key_violations(
            scan_table(spark, source, child),
            scan_table(spark, source, parent),
            parent.id_column,
        )
        orphan_writes[child.name, parent.id_column] = Replace(
            f"{child.name}_orphans_by_{parent.id_column}", orphans
        )
    warehouse = Warehouse(spark, output)
    warehouse.publish(*orphan_writes.values())
    return findings.summarize_missing_parents(
        {key: warehouse.read(write.table) for key, write in orphan_writes.items()}
    )


def _run_upsert(
    spark: SparkSession, source: Source, output: str | None, spec: TableSpec
) -> DataFrame:
    lines = scan_raw_table(spark, source, BATCH_SPECS_BY_TABLE[spec.name])
    warehouse = _open_for_upserts(spark, source, output, spec)
    apply_batches(warehouse, {spec.name: lines})
    return warehouse.read(spec.name)


def _open_for_upserts(
    spark: SparkSession, source: Source, output: str | None, *specs: TableSpec
) -> Warehouse:
    """Open the warehouse, failing before any write if an initial table has duplicate natural keys.

    Upserts preserve uniqueness, so each table is only checked before its first load.
    """
    warehouse = Warehouse(spark, output)

    def validate_unique_key(spec: TableSpec) -> None:
        table_source = warehouse.root if warehouse.was_written(spec.name) else source
        if not warehouse.has(load_log_name(spec.name)) and has_table(
            spark, table_source, spec
        ):
            duplicates = find_duplicate_keys(
                scan_table(spark, table_source, spec), [spec.natural_key]
            )
            raise_on_violations(
                duplicates, f"{spec.name} holds a {spec.natural_key} more than once"
            )

    run_concurrently(spark, [partial(validate_unique_key, spec) for spec in specs])
    return open_warehouse(spark, source, warehouse.root, *specs)


def _read_batch_lines(
    spark: SparkSession, source: Source, spec: TableSpec
) -> DataFrame:
    if has_table(spark, source, spec):
        return scan_raw_table(spark, source, spec)
    log.warning("the source has no %s; skipping them", spec.name)
    return create_empty_df(spark, spec.schema)
