"""Hierarchical shrinkage: predict a value from the means of progressively finer groups, weighted by group size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import ratio
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.sources.scratch import pin

# Sum targets in fixed point (millionths) so that the model is independent of row order.
# The sums are decimals, since trillions of rows would overflow 64 bits.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class ShrinkageLevel:
    """Grouping keys and the prior weight, in rows, given to the coarser estimate when blended with a group's mean."""

    keys: tuple[str, ...]
    prior_rows: float


def predict_shrunk_mean(
    history_df: DataFrame,
    df: DataFrame,
    target: Column,
    levels: Sequence[ShrinkageLevel],
    default: float,
) -> DataFrame:
    """Add a `prediction` of `target` to `df`, fitted only on `history_df`.

    The prediction starts at the global mean, or `default` if there is no history, and is blended with the row's
    group mean at each level, coarsest first. An unseen group or a null key leaves it unchanged. The model is
    stored in DataFrames, so it scales to one group per ad.
    """
    keys = list(dict.fromkeys(key for level in levels for key in level.keys))
    scaled_target = F.rint(target * _FIXED_POINT_SCALE).cast("long").cast("decimal(19)")
    base_stats_df = pin(
        history_df.groupBy(*keys).agg(
            F.count(scaled_target).alias("_rows"), F.sum(scaled_target).alias("_units")
        )
    )
    agg_exprs = [
        F.sum("_rows").alias("_rows"),
        ratio(F.sum("_units"), F.lit(_FIXED_POINT_SCALE)).alias("_sum"),
    ]

    global_mean_df = base_stats_df.agg(*agg_exprs).select(
        F.coalesce(ratio("_sum", "_rows"), F.lit(default)).alias("prediction")
    )
    predictions_df = join_dimension(df, global_mean_df, [])
    for level in levels:
        shrunk_mean = (F.col("_sum") + F.col("prediction") * level.prior_rows) / (
            F.col("_rows") + level.prior_rows
        )
        level_stats_df = pin_if_large(
            base_stats_df.groupBy(*level.keys).agg(*agg_exprs)
        )
        predictions_df = join_dimension(
            predictions_df, level_stats_df, level.keys, keyed_like=df
        )
        predictions_df = predictions_df.select(
            *df.columns, F.coalesce(shrunk_mean, "prediction").alias("prediction")
        )
    return predictions_df
