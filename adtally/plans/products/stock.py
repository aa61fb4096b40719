"""Inventory reorder points that limit stockouts during the delivery lead time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import utc_date
from adtally.functions.numbers import TOTAL_TYPE, as_double, sum_or_zero
from adtally.operators.prepare import drop_nulls
from adtally.operators.sizing import pin_if_large

LEAD_DAYS, SERVICE_PERCENT = 14, 95


def compute_reorder_points(
    sales_df: DataFrame,
    products_df: DataFrame,
    lead_days: int = LEAD_DAYS,
    service_percent: int = SERVICE_PERCENT,
) -> DataFrame:
    """Compute the minimum stock per product that covers `service_percent` of past lead-time windows, and its cost.

    Windows of `lead_days` consecutive UTC dates slide from the first to the last sale of any product; a shorter
    history forms a single window. Returns are excluded from demand. `short_windows` counts windows with a stockout.
    Sales are pre-aggregated by day, so window functions see at most three rows per product and day at any volume.
    """
    spans_df = _compute_lead_time_demand(sales_df, lead_days)
    demand_window = Window.partitionBy("product_id").orderBy("demand")
    lower_demand_count = F.coalesce(
        F.sum("waits").over(demand_window.rangeBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    within_service_level = (
        lower_demand_count * 100
        < F.sum("waits").over(Window.partitionBy("product_id")) * service_percent
    )
    stock_levels = spans_df.withColumn("is_needed", within_service_level).groupBy(
        "product_id"
    )
    stock_levels = stock_levels.agg(
        (
            as_double(F.sum(F.col("demand").cast("decimal(19)") * F.col("waits")))
            / F.sum("waits")
        ).alias("mean_demand"),
        F.max("demand").alias("peak_demand"),
        F.max(F.when(F.col("is_needed"), F.col("demand"))).alias("reorder_point"),
        sum_or_zero(F.when(~F.col("is_needed"), F.col("waits"))).alias("short_windows"),
    )
    with_cost_df = stock_levels.join(
        products_df.select("product_id", "unit_cost"), "product_id", "left"
    )
    stock_cost = F.col("reorder_point").cast("decimal(19)") * F.col("unit_cost")
    return with_cost_df.select(
        *stock_levels.columns, stock_cost.cast(TOTAL_TYPE).alias("stock_cost")
    )


def _compute_lead_time_demand(sales_df: DataFrame, lead_days: int) -> DataFrame:
    """Return each product's run-length encoded lead-time `demand`, where `waits` is the number of windows in a run.

    Demand changes only when a day with sales enters or leaves the sliding window, so days without sales add no rows.
    """
    valid_sales_df = drop_nulls(sales_df.filter("qty > 0"), "product_id", "sold_at")
    daily_df = valid_sales_df.groupBy(
        "product_id", F.unix_date(utc_date("sold_at")).alias("day")
    ).agg(F.sum("qty").alias("qty"))
    daily_df = pin_if_large(daily_df)
    first_day, last_day = (
        day or 0 for day in daily_df.agg(F.min("day"), F.max("day")).first()
    )
    num_windows = max(1, last_day - first_day + 2 - lead_days)

    deltas_expr = f"""stack(3,
        0, 0L,
        greatest(day - {first_day} - {lead_days - 1}, 0), qty,
        least(day - {first_day} + 1, {num_windows}), -qty
    ) AS (wait, change)"""
    time_window = Window.partitionBy("product_id").orderBy("wait")
    spans_df = daily_df.selectExpr("product_id", deltas_expr).select(
        "product_id",
        F.sum("change").over(time_window).alias("demand"),
        (F.lead("wait", 1, num_windows).over(time_window) - F.col("wait")).alias(
            "waits"
        ),
    )
    return spans_df.filter("waits > 0")
