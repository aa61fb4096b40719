"""Streaming updates to the product report and daily sales totals."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adtally.functions.dates import utc_date
from adtally.plans.products.report import (
    product_sales,
    build_report_from_totals,
    sales_totals,
)
from adtally.sources.ledger import ADDED, NEWEST, Ledger
from adtally.sources.marts import mart_name
from adtally.sources.partitions import weekly_partition_label, merge_into_partitions
from adtally.sources.warehouse import Warehouse
from adtally.streaming.sink import MicroBatchUpdate, ledger_sink, warehouse_sink

LIVE_PRODUCT_REPORT = Ledger(
    mart_name("live_product_report"),
    {
        "product_id": None,
        "product_name": NEWEST,
        **dict.fromkeys(("total_revenue", "sales_frequency", "sales_volume"), ADDED),
        "profit_margin_pct": NEWEST,
    },
)
DAILY_SALES = mart_name("daily_sales")

_LINE_COLUMNS = ("product_id", "sale_id", "qty", "unit_price")


def maintain_product_report(
    sales_df: DataFrame, warehouse: Warehouse, products_df: DataFrame
) -> DataStreamWriter:
    """Aggregate incoming sales into the product report. Only affected products are looked up and written."""

    def build_batch_report(batch_df: DataFrame) -> DataFrame:
        return build_report_from_totals(product_sales(batch_df), products_df)

    return ledger_sink(
        sales_df.select(*_LINE_COLUMNS),
        warehouse,
        "product_report",
        LIVE_PRODUCT_REPORT,
        build_batch_report,
    )


def maintain_daily_sales(sales_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate incoming sales by product and UTC sale date. Only affected weekly partitions are rewritten."""
    totals = sales_totals("product_id", "sale_date")

    def build_update(batch_df: DataFrame) -> MicroBatchUpdate:
        partition_label = weekly_partition_label("sale_date")
        return MicroBatchUpdate(
            [
                merge_into_partitions(
                    warehouse,
                    DAILY_SALES,
                    totals.of(batch_df),
                    partition_label,
                    totals.merge,
                )
            ]
        )

    dated_sales_df = sales_df.select(
        *_LINE_COLUMNS, utc_date("sold_at").alias("sale_date")
    )
    return warehouse_sink(dated_sales_df, warehouse, "daily_sales", build_update)
