"""Entry points for ad-level reports."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.prepare import project
from adtally.operators.runs import (
    filter_latest_run,
    require_latest_run,
    split_at_latest_run,
)
from adtally.plans.ads import changes, estimates, kpis, predictions
from adtally.sources.exports import (
    export_path,
    export_report_csv,
    read_csv,
    report_schema,
)
from adtally.sources.marts import materialize_mart
from adtally.sources.schemas import AD_FACTS, PRODUCTS
from adtally.sources.scratch import resolve_output_dir
from adtally.sources.tables import Source, scan_table
from adtally.sources.warehouse import Warehouse

KPI_MART = "snap_ads_kpis"
TOP_MART = "snap_ads_top5"


def ad_kpis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute KPIs for every ad in the latest run and publish them as `mart.snap_ads_kpis`."""
    ads = require_latest_run(scan_table(spark, source, AD_FACTS), AD_FACTS.name)
    return materialize_mart(Warehouse(spark, output), KPI_MART, kpis.score_ads(ads))


def top_ads_by_margin(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the latest run's five ads with the most margin as `mart.snap_ads_top5`."""
    ads = filter_latest_run(scan_table(spark, source, AD_FACTS))
    return materialize_mart(Warehouse(spark, output), TOP_MART, kpis.get_top_ads(ads))


def ad_report_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the latest run's ad KPIs as CSV with two decimal places, and return the file's main columns."""
    scored = kpis.score_ads(filter_latest_run(scan_table(spark, source, AD_FACTS)))
    path = export_path(resolve_output_dir(spark, output), f"{KPI_MART}.csv")
    export_report_csv(scored, path)
    dimensions = ["ad_id", "run_ts", "campaign_id", "adset_name", "category_id", "sku"]
    measures = [
        "budget",
        "conversions",
        "ctr",
        "revenue",
        "cpa",
        "roas",
        "margin",
        "margin_pct",
    ]
    return project(read_csv(spark, path, report_schema(scored)), dimensions + measures)


def top_ads_per_campaign(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top five ads by margin for each run and campaign."""
    return kpis.get_top_ads_per_campaign(scan_table(spark, source, AD_FACTS))


def ad_kpi_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ads by run, category and profit class, with all subtotals for dashboard queries."""
    return kpis.build_kpi_cube(scan_table(spark, source, AD_FACTS))


def ad_margin_after_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net margins for the latest run and flag ads that are profitable only before cost of goods sold."""
    ads = filter_latest_run(scan_table(spark, source, AD_FACTS))
    return kpis.compute_margin_after_cost(ads, scan_table(spark, source, PRODUCTS))


def ad_run_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ads that were added, removed or changed in the latest run."""
    return changes.diff_latest_runs(scan_table(spark, source, AD_FACTS))


def profit_class_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ad count and total budget for each run-to-run profit class transition."""
    return changes.class_transitions(scan_table(spark, source, AD_FACTS))


def approx_ad_kpi_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each run's CPA, ROAS, CTR and margin quantiles as benchmarks for individual ads."""
    return estimates.estimate_kpi_quantiles(scan_table(spark, source, AD_FACTS))


def approx_distinct_advertised(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of active ads, campaigns and SKUs by run, by category and overall."""
    return estimates.estimate_distinct_counts(scan_table(spark, source, AD_FACTS))


def approx_pareto_cutoff(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the revenue cutoff for the top ads that account for 75% of each run's revenue."""
    return estimates.estimate_revenue_cutoffs(scan_table(spark, source, AD_FACTS))


def learn_impressions(spark: SparkSession, source: Source) -> DataFrame:
    """Impute the latest run's missing impressions using click-through rates learned from earlier runs."""
    return predictions.fill_impressions(
        *split_at_latest_run(scan_table(spark, source, AD_FACTS))
    )


def predict_unprofitable_ads(spark: SparkSession, source: Source) -> DataFrame:
    """Predict which ads in the latest run are unprofitable, based on earlier runs."""
    return predictions.loss_probabilities(
        *split_at_latest_run(scan_table(spark, source, AD_FACTS))
    )
