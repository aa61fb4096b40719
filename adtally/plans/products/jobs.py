"""Entry points for the product reports."""

import logging
import pkgutil

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.prepare import require_rows
from adtally.plans.products import (
    assistant,
    clusters,
    demand,
    prices,
    report,
    segments,
    stock,
)
from adtally.sources.marts import materialize_mart, materialize_marts
from adtally.sources.schemas import ADSET_FACTS, PRODUCT_BATCHES, PRODUCTS, SALES
from adtally.sources.scratch import short_lived_pins
from adtally.sources.tables import Source, scan_table
from adtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Spark config key for the LLM completion function, given as `module:function`.
ASSISTANT_SETTING = "spark.adtally.assistant"


def product_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue, sales frequency, volume and catalogue margin per sold product, by descending revenue."""
    products_df = scan_table(spark, source, PRODUCTS)
    sales_df = require_rows(scan_table(spark, source, SALES), SALES.name)
    return report.sort_by_revenue(
        report.build_report_from_totals(report.product_sales(sales_df), products_df)
    )


def product_sales_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sold products by revenue and flag the top products that account for 75% of it."""
    return report.compute_sales_pareto(scan_table(spark, source, SALES))


def product_ad_return(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's ad spend with its actual sales and cost of goods sold."""
    return report.compute_advertising_return(
        *[scan_table(spark, source, spec) for spec in (ADSET_FACTS, SALES, PRODUCTS)]
    )


def segment_products(spark: SparkSession, source: Source) -> DataFrame:
    """Classify sold products into four segments by sales volume and margin."""
    volumes_df = _read_sales_totals(spark, source).select("product_id", "sales_volume")
    segmented_df = segments.with_segments(
        volumes_df, scan_table(spark, source, PRODUCTS)
    )
    return segmented_df.select(
        "product_id", "product_name", "sales_volume", "profit_margin_pct", "segment"
    )


def segment_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Segment products for each month and count the transitions between segments."""
    return segments.count_segment_transitions(
        scan_table(spark, source, SALES), scan_table(spark, source, PRODUCTS)
    )


@short_lived_pins()
def cluster_product_segments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cluster products into four segments and publish the assignments with each segment's centroid and size."""
    metrics_df = report.build_report_from_totals(
        _read_sales_totals(spark, source), scan_table(spark, source, PRODUCTS)
    )
    clustered_df = clusters.cluster_products(metrics_df)
    marts = {
        "product_clusters": clustered_df.drop("point"),
        "product_cluster_centres": clusters.profile_segments(clustered_df),
    }
    return materialize_marts(Warehouse(spark, output), marts)["product_clusters"]


def assistant_segment_prompts(spark: SparkSession, source: Source) -> DataFrame:
    """Build LLM segmentation prompts from the product report."""
    return assistant.build_prompts(_build_assistant_requests(spark, source))


def assistant_product_segments(
    spark: SparkSession, source: Source, ask: assistant.CompletionFn | None = None
) -> DataFrame:
    """Segment products with an LLM, falling back to the median rule for any it does not classify."""
    completion_fn_path = spark.conf.get(ASSISTANT_SETTING, None)
    if ask is None and completion_fn_path:
        ask = pkgutil.resolve_name(completion_fn_path)
    if ask is None:
        log.warning(
            "%s names no language model, so the median rule decides every segment",
            ASSISTANT_SETTING,
        )
    return assistant.segment_with_assistant(
        _build_assistant_requests(spark, source), ask
    )


@short_lived_pins()
def product_price_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish every version of each product's name, price and cost as `mart.product_price_history`."""
    products_df = scan_table(spark, source, PRODUCTS)
    batch_lines_df = scan_table(spark, source, PRODUCT_BATCHES)
    return materialize_mart(
        Warehouse(spark, output),
        "product_price_history",
        prices.build_price_history(products_df, batch_lines_df),
    )


def sales_margin_at_historic_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's realised margin and discount using the prices in effect at the time of each sale."""
    return prices.compute_realised_margins(
        *[
            scan_table(spark, source, spec)
            for spec in (SALES, PRODUCTS, PRODUCT_BATCHES)
        ]
    )


def approx_frequent_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find products estimated to account for at least 0.1% of a week's sale lines."""
    return demand.find_frequent_products(scan_table(spark, source, SALES))


def forecast_product_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest each product's demand forecast on the last four weeks, returning forecasts and actuals."""
    return demand.forecast_demand(
        scan_table(spark, source, SALES), held_out_weeks=demand.HORIZON_WEEKS
    )


def upcoming_product_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each product's demand for the four weeks after the last sale."""
    return demand.forecast_demand(scan_table(spark, source, SALES)).drop("actual_qty")


def product_reorder_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's reorder point for a 14-day lead time at a 95% service level."""
    return stock.compute_reorder_points(
        scan_table(spark, source, SALES), scan_table(spark, source, PRODUCTS)
    )


def _read_sales_totals(spark: SparkSession, source: Source) -> DataFrame:
    return report.product_sales(scan_table(spark, source, SALES))


def _build_assistant_requests(spark: SparkSession, source: Source) -> DataFrame:
    segmented_df = segments.with_segments(
        _read_sales_totals(spark, source), scan_table(spark, source, PRODUCTS)
    )
    return assistant.with_requests(segmented_df)
