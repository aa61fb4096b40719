"""Entry points for ad-set and campaign reports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.prepare import require_rows
from adtally.plans.adsets import (
    attribution,
    audits,
    incremental,
    placements,
    rollups,
    trends,
)
from adtally.session import run_concurrently
from adtally.sources.exports import export_csv, export_path, read_csv
from adtally.sources.marts import materialize_marts, read_snapshot, snapshot_tables
from adtally.sources.schemas import (
    AD_FACTS,
    ADSET_FACTS,
    ADSET_KEYS,
    ADSET_PRODUCTS,
    ADSETS,
    CAMPAIGNS,
    LATEST_RUN_VIEW,
    PRODUCTS,
    SALES,
)
from adtally.sources.scratch import resolve_output_dir, pin, short_lived_pins
from adtally.sources.tables import Source, naming_table, scan_table
from adtally.sources.views import offer_latest_run
from adtally.sources.warehouse import Warehouse


def kpi_report_by_id(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Roll up facts by ID, export four CSV files, and return the ad-set and campaign KPIs ordered by margin."""
    facts = _read_required_facts(spark, source)
    adsets = pin(rollups.kpi_adset_by_id(facts))
    campaigns = rollups.kpi_campaign_by_id(adsets)
    files = {
        "kpi_adset": rollups.sort_by_margin(adsets),
        "kpi_campaign": rollups.sort_by_margin(campaigns),
        "kpi_global": rollups.kpi_global(adsets),
        "top_10_products": rollups.rank_products_by_id(facts).drop("position"),
    }
    _export(spark, resolve_output_dir(spark, output), files)
    return rollups.union_kpi_levels(adsets, campaigns)


def kpi_global_by_id(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export and return the global totals and ratios for all facts, with integer counts."""
    global_kpis = rollups.kpi_global(
        rollups.aggregate_by_id(_read_required_facts(spark, source), keys=[])
    )
    path = export_path(resolve_output_dir(spark, output), "kpi_global.csv")
    export_csv(global_kpis, path)
    return read_csv(spark, path, global_kpis.schema)


def top_products_by_id(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export and return the top ten product IDs by advertising revenue."""
    top_products = pin(
        rollups.rank_products_by_id(scan_table(spark, source, ADSET_FACTS))
    )
    _export(
        spark,
        resolve_output_dir(spark, output),
        {"top_10_products": top_products.drop("position")},
    )
    return top_products


@short_lived_pins()
def kpi_mart_by_name(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Snapshot facts and dimensions, publish four name-based marts, and return the ad-set and campaign KPIs."""
    inputs = {
        spec.name: scan_table(spark, source, spec) for spec in (CAMPAIGNS, PRODUCTS)
    }
    inputs[ADSET_FACTS.name] = _read_required_facts(spark, source)
    warehouse = Warehouse(spark, output)
    snapshot_tables(warehouse, inputs)

    facts, campaigns, products = (
        read_snapshot(warehouse, spec) for spec in (ADSET_FACTS, CAMPAIGNS, PRODUCTS)
    )
    adsets = pin(rollups.kpi_adset_by_name(facts, campaigns))
    results = {
        "kpi_adset_by_name": adsets,
        "kpi_campaign_by_name": rollups.kpi_campaign_by_name(adsets),
        "kpi_global_by_name": rollups.kpi_global(adsets),
        "top_products_by_name": rollups.rank_products_by_name(facts, products),
    }
    marts = materialize_marts(warehouse, results)
    return rollups.union_kpi_levels(
        marts["kpi_adset_by_name"], marts["kpi_campaign_by_name"]
    )


def kpi_global_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return the global totals and ratios for facts that match a campaign, with fractional counts."""
    facts = scan_table(spark, source, ADSET_FACTS)
    campaigns = scan_table(spark, source, CAMPAIGNS)
    return rollups.kpi_global(rollups.aggregate_by_name(facts, campaigns, keys=[]))


def top_products_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten product names by advertising revenue."""
    return rollups.rank_products_by_name(
        scan_table(spark, source, ADSET_FACTS), scan_table(spark, source, PRODUCTS)
    )


def named_adset_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich ad-set facts with campaign and product names for analysis at a finer grain than the marts."""
    return rollups.enrich_adsets(
        *[
            scan_table(spark, source, spec)
            for spec in (ADSET_FACTS, CAMPAIGNS, PRODUCTS)
        ]
    )


def impute_impressions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the simulated click-through rate and imputed impressions that the rollups use for each fact."""
    imputed = rollups.with_imputed_impressions(scan_table(spark, source, ADSET_FACTS))
    return imputed.select(
        *ADSET_KEYS,
        "clicks",
        "simulated_ctr",
        "impressions_truncated",
        "impressions_rounded",
    )


def adset_latest_run(spark: SparkSession, source: Source) -> DataFrame:
    """Create the `v_adset_sim_last` view over the latest run of the source's ad-set facts, and return its rows."""
    with naming_table(ADSET_FACTS):
        offer_latest_run(spark, source, ADSET_FACTS, LATEST_RUN_VIEW)
    return spark.table(LATEST_RUN_VIEW)


def attribute_sales_to_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute actual sales to the campaigns advertising each product, and include their claimed revenue."""
    return attribution.attribute_sales(
        scan_table(spark, source, ADSET_FACTS), scan_table(spark, source, SALES)
    )


def campaign_run_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Track each campaign's spend, budget utilization, margin and ROAS across runs."""
    return trends.compute_campaign_trend(
        scan_table(spark, source, ADSET_FACTS), scan_table(spark, source, CAMPAIGNS)
    )


def merge_kpi_increment(
    spark: SparkSession, source: Source, output: str, increment: str
) -> DataFrame:
    """Merge the source's facts into the stored totals per run and campaign, unless `increment` was already applied."""
    warehouse = Warehouse(spark, output)
    incremental.merge_increment(
        warehouse, increment, scan_table(spark, source, ADSET_FACTS)
    )
    return warehouse.read(incremental.CAMPAIGN_RUN_TOTALS)


def reconcile_ads_with_adsets(spark: SparkSession, source: Source) -> DataFrame:
    """Find the ad sets whose spend differs between the ad facts and the ad-set facts."""
    return audits.reconcile_spend(
        scan_table(spark, source, AD_FACTS), scan_table(spark, source, ADSET_FACTS)
    )


def audit_stored_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Find the facts whose stored measures are inconsistent with each other."""
    return audits.find_inconsistent_measures(scan_table(spark, source, ADSET_FACTS))


def adset_product_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each campaign's planned products with the products that had actual spend."""
    tables = [
        scan_table(spark, source, spec)
        for spec in (ADSETS, ADSET_PRODUCTS, ADSET_FACTS)
    ]
    return placements.compute_placement_coverage(*tables)


def competing_adset_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the ad sets that promote the same products, so that their budgets can be planned together."""
    return placements.find_competing_groups(scan_table(spark, source, ADSET_PRODUCTS))


def _read_required_facts(spark: SparkSession, source: Source) -> DataFrame:
    return require_rows(scan_table(spark, source, ADSET_FACTS), ADSET_FACTS.name)


def _export(spark: SparkSession, output: str, files: Mapping[str, DataFrame]) -> None:
    export_tasks = [
        partial(export_csv, df, export_path(output, f"{name}.csv"))
        for name, df in files.items()
    ]
    run_concurrently(spark, export_tasks)
