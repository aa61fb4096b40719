"""Weekly demand: frequent product detection and forecasting."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import utc_date, week_start
from adtally.functions.numbers import ratio, sum_or_zero
from adtally.operators.prepare import drop_nulls
from adtally.sources.scratch import pin

HORIZON_WEEKS = 4
# Hyperparameter grid for the forecast. The first value of each is the default when there is no data to tune on.
DECAYS = (0.75, 0.5, 0.65, 0.85, 0.95)
DEDUCTIONS = (0.5, 0.0, 0.25, 1.0, 1.5)

# The error of a frequent-items sketch with n counters is at most 3.5 / n of its input size.
_SKETCH_ERROR = 3.5
# Quantities are summed as fixed-point integers (millionths) so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def find_frequent_products(sales_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return products with at least `min_share` of a week's sale lines, using one frequent-items sketch per week.

    There are no false negatives. Counts may be overestimated by a third of that share, allowing a few false positives.
    """
    num_counters = round(3 * _SKETCH_ERROR / min_share)
    top_items = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(round(2 / min_share)),
        F.lit(num_counters),
    )
    weekly_df = (
        _with_week_start(sales_df)
        .groupBy("week_start")
        .agg(F.count("*").alias("week_lines"), top_items.alias("items"))
    )
    return (
        weekly_df.select(
            "week_start",
            "week_lines",
            F.inline("items").alias("product_id", "estimated_lines"),
        )
        .filter(ratio("estimated_lines", "week_lines") >= min_share)
        .select("week_start", "product_id", "week_lines", "estimated_lines")
    )


def compute_weekly_demand(sales_df: DataFrame) -> DataFrame:
    """Sum units sold per product and week. Returns do not count as demand and are excluded."""
    return (
        _with_week_start(sales_df.filter("qty > 0"))
        .groupBy("product_id", "week_start")
        .agg(F.sum("qty").alias("qty"))
    )


def forecast_demand(
    sales_df: DataFrame, held_out_weeks: int = 0, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Return each product's `forecast_qty` for `horizon` weeks, excluding the last `held_out_weeks` from training.

    The forecast is an exponentially weighted mean minus a fixed deduction, because a product with intermittent
    demand sells nothing in a typical week. Both hyperparameters are tuned on the last weeks of the training data.
    `actual_qty` is the observed demand for the week.
    """
    weekly_df = pin(compute_weekly_demand(sales_df))
    first_week, last_week = weekly_df.agg(
        F.min("week_start"), F.max("week_start")
    ).first()
    if last_week is None:
        first_week = last_week = date.today()
    forecast_start = last_week + timedelta(weeks=1 - held_out_weeks)
    decay, deduction = _tune_hyperparameters(
        weekly_df, first_week, forecast_start - timedelta(weeks=horizon), horizon
    )

    levels_df = _compute_smoothed_levels(
        weekly_df, first_week, forecast_start, horizon, [decay]
    )
    horizon_df = levels_df.select(
        "product_id", "levels", F.posexplode("actuals").alias("ahead", "actual_qty")
    )
    return horizon_df.select(
        "product_id",
        F.date_add(F.lit(forecast_start), F.col("ahead") * 7).alias("week_start"),
        "actual_qty",
        _forecast(F.col("levels")[0], F.lit(deduction)).alias("forecast_qty"),
    )


def _with_week_start(sales_df: DataFrame) -> DataFrame:
    return drop_nulls(sales_df, "product_id", "sold_at").withColumn(
        "week_start", week_start(utc_date("sold_at"))
    )


def _forecast(level: Column, deduction: Column) -> Column:
    return F.greatest(level - deduction, F.lit(0.0))


def _cap_outlier(qty: Column) -> Column:
    """Cap a product's peak week at twice its second highest so that one bulk order does not dominate the forecast."""
    qty_desc_window = Window.partitionBy("product_id").orderBy(qty.desc())
    second_highest = F.nth_value(qty, 2).over(
        qty_desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return F.least(qty, second_highest * 2)


def _compute_smoothed_levels(
    weekly_df: DataFrame,
    first_week: date,
    cutoff: date,
    horizon: int,
    decays: Sequence[float],
) -> DataFrame:
    """For each product sold before `cutoff`, return its weighted mean per decay and its `actuals` from `cutoff` on."""
    week_offset = (F.datediff("week_start", F.lit(cutoff)) / 7).cast("int")
    training_weeks = max(1, (cutoff - first_week).days // 7)
    capped_df = weekly_df.withColumn(
        "past_qty", _cap_outlier(F.when(week_offset < 0, F.col("qty")))
    )

    def compute_level(decay: float) -> Column:
        weighted_qty = F.when(
            week_offset < 0,
            F.rint(
                F.col("past_qty")
                * F.pow(F.lit(decay), -1 - week_offset)
                * _FIXED_POINT_SCALE
            ),
        )
        return F.sum(weighted_qty.cast("long")) / (
            _FIXED_POINT_SCALE * (1 - decay**training_weeks) / (1 - decay)
        )

    actuals = [
        sum_or_zero(F.when(week_offset == week, F.col("qty")))
        for week in range(horizon)
    ]
    levels_df = capped_df.groupBy("product_id").agg(
        F.array(*[compute_level(decay) for decay in decays]).alias("levels"),
        F.array(*actuals).alias("actuals"),
        F.bool_or(week_offset < 0).alias("sold_before"),
    )
    return levels_df.filter("sold_before")


def _tune_hyperparameters(
    weekly_df: DataFrame, first_week: date, cutoff: date, horizon: int
) -> tuple[float, float]:
    """Grid-search the decay and deduction in a single pass, minimising absolute error on the weeks from `cutoff`."""
    grid = list(product(range(len(DECAYS)), DEDUCTIONS))
    forecasts = F.array(
        *[
            _forecast(F.col("levels")[decay_index], F.lit(deduction))
            for decay_index, deduction in grid
        ]
    )
    trials_df = _compute_smoothed_levels(
        weekly_df, first_week, cutoff, horizon, DECAYS
    ).select("actuals", F.posexplode(forecasts).alias("trial", "forecast"))
    abs_error = sum(
        F.abs(F.col("actuals")[week] - F.col("forecast")) for week in range(horizon)
    )
    errors_df = trials_df.groupBy("trial").agg(
        F.sum((abs_error * _FIXED_POINT_SCALE).cast("long").cast("decimal(20)")).alias(
            "error"
        )
    )
    best_trial = errors_df.orderBy("error", "trial").first()
    decay_index, deduction = grid[best_trial["trial"] if best_trial else 0]
    return DECAYS[decay_index], deduction
