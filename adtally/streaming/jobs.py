"""Streaming job entry points. Each watches `inbox` for Parquet files and returns an unstarted writer.

`source` provides the campaigns and products, which are read as of stream startup, and the
initial facts used to seed a new warehouse.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from adtally.plans.loading.core import CORE_TABLES, open_warehouse
from adtally.sources.schemas import (
    AD_FACTS,
    ADSET_FACTS,
    ADSET_FEED,
    CAMPAIGNS,
    PRODUCT_BATCHES,
    PRODUCTS,
    SALES,
)
from adtally.sources.tables import Source, scan_table, stream_table
from adtally.sources.warehouse import Warehouse
from adtally.streaming import advertising, loads, sales


def stream_adset_kpis(spark: SparkSession, inbox: str, output: str) -> DataStreamWriter:
    """Incrementally update `mart.live_adset_totals` from incoming ad set facts."""
    return advertising.maintain_adset_totals(
        stream_table(spark, inbox, ADSET_FACTS), Warehouse(spark, output)
    )


def stream_budget_alerts(
    spark: SparkSession, inbox: str, output: str, source: Source
) -> DataStreamWriter:
    """Update `mart.budget_alerts`, which lists campaigns that overspend within a run, from incoming facts."""
    facts_df = stream_table(spark, inbox, ADSET_FACTS)
    campaigns_df = scan_table(spark, source, CAMPAIGNS)
    return advertising.maintain_budget_alerts(
        facts_df, Warehouse(spark, output), campaigns_df
    )


def stream_latest_run_plan(
    spark: SparkSession, inbox: str, output: str
) -> DataStreamWriter:
    """Refresh `mart.live_budget_plan` for the latest run as ads arrive."""
    return advertising.maintain_latest_plan(
        stream_table(spark, inbox, AD_FACTS), Warehouse(spark, output)
    )


def stream_product_report(
    spark: SparkSession, inbox: str, output: str, source: Source
) -> DataStreamWriter:
    """Incrementally update `mart.live_product_report` from incoming sales."""
    sales_df = stream_table(spark, inbox, SALES)
    products_df = scan_table(spark, source, PRODUCTS)
    return sales.maintain_product_report(
        sales_df, Warehouse(spark, output), products_df
    )


def stream_daily_sales(
    spark: SparkSession, inbox: str, output: str
) -> DataStreamWriter:
    """Keep `mart.daily_sales` current by time of sale, correcting past days when late lines arrive."""
    return sales.maintain_daily_sales(
        stream_table(spark, inbox, SALES), Warehouse(spark, output)
    )


def stream_feed_load(
    spark: SparkSession, inbox: str, output: str, source: Source
) -> DataStreamWriter:
    """Load incoming feed records into the fact table exactly once and quarantine invalid records."""
    records_df = stream_table(spark, inbox, ADSET_FEED)
    return loads.load_feed(
        records_df, open_warehouse(spark, source, output, *CORE_TABLES)
    )


def stream_product_upserts(
    spark: SparkSession, inbox: str, output: str, source: Source
) -> DataStreamWriter:
    """Upsert product changes into `live_products`, a copy of the catalogue. Changes may arrive out of order."""
    changes_df = stream_table(spark, inbox, PRODUCT_BATCHES)
    products_df = scan_table(spark, source, PRODUCTS)
    return loads.maintain_catalogue(changes_df, Warehouse(spark, output), products_df)
