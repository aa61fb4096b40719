"""Rule-based product segmentation into four quadrants, split at the median sales volume and margin."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import month_start, utc_date
from adtally.functions.metrics import comparable_product_margin
from adtally.operators.quantiles import median_thresholds
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.plans.products.report import join_products, sales_totals

# Business labels for the segments: high volume and margin, high margin only, high volume only, neither.
SEGMENTS = STAR, NICHE, VOLUME, SLEEPER = "Estrella", "Nicho", "Volumen", "Durmiente"


def with_segments(
    totals_df: DataFrame, products_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add catalogue attributes and `segment` to sales totals. Medians are computed within each group."""
    enriched_df = pin_if_large(
        join_products(totals_df, products_df).withColumn(
            "margin", comparable_product_margin()
        )
    )
    with_thresholds_df = join_dimension(
        enriched_df,
        pin_if_large(
            median_thresholds(enriched_df, ["sales_volume", "margin"], group_cols)
        ),
        group_cols,
    )
    high_volume, high_margin = (
        F.col(name) >= F.col(f"{name}_threshold") for name in ("sales_volume", "margin")
    )
    segment = (
        F.when(high_volume & high_margin, STAR)
        .when(high_margin, NICHE)
        .when(high_volume, VOLUME)
        .otherwise(SLEEPER)
    )
    return with_thresholds_df.withColumn("segment", segment)


def count_segment_transitions(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count products per month and segment transition. `from_segment` is 'none' if unsold the previous month."""
    dated_sales_df = sales_df.withColumn(
        "month_start", month_start(utc_date("sold_at"))
    )
    volumes_df = (
        sales_totals("product_id", "month_start")
        .of(dated_sales_df)
        .select("product_id", "month_start", "sales_volume")
    )
    month_window = Window.partitionBy("product_id").orderBy("month_start")
    sold_previous_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    transitions_df = with_segments(volumes_df, products_df, ["month_start"]).select(
        "month_start",
        F.when(sold_previous_month, F.lag("segment").over(month_window))
        .otherwise("none")
        .alias("from_segment"),
        F.col("segment").alias("to_segment"),
    )
    return transitions_df.groupBy(transitions_df.columns).agg(
        F.count("*").alias("product_count")
    )
