"""Pareto analysis: find the top rows that account for a given share of a total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.numbers import ratio, share_excess
from adtally.operators.ordered import (
    WindowScan,
    descending,
    group_sum,
    nulls_last,
    ordered_window,
    row_number,
    running_sum,
)
from adtally.operators.skew import join_dimension
from adtally.sources.scratch import pin

PARETO_SHARE = 0.75

_BANDS_PER_DOUBLING = 16


def cumulative_share(
    df: DataFrame,
    value: str,
    tiebreakers: Sequence[str],
    groups: Sequence[str] = (),
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Rank each group's rows by a decimal `value` descending, then by `tiebreakers` ascending with nulls last.

    Adds `position`, `running_value`, `group_value`, `cum_share` (`running_value / group_value`, or null if the
    total is 0), and `group_<name>` for each column in `also_sum`.
    """
    sum_scans = {
        name: group_sum(column)
        for name, column in _group_sum_columns(value, also_sum).items()
    }
    return _add_cumulative_share(
        _rank_by_value(df, value, tiebreakers, groups, **sum_scans)
    )


def within_share(share: float = PARETO_SHARE) -> Column:
    """Return whether a row's cumulative share is at most `share`. The first row of a group always qualifies."""
    is_within_share = share_excess("running_value", "group_value", share) <= 0
    return (F.col("position") == 1) | F.coalesce(is_within_share, F.lit(False))


def min_cutoff_percent() -> Column:
    """For each row of a Pareto cut, return the lowest integer cutoff percentage that includes it."""
    rounded_percent = F.greatest(F.rint(F.col("cum_share") * 100), F.lit(0.0))
    is_above = share_excess("running_value", "group_value", rounded_percent / 100) > 0
    return F.when(F.col("position") == 1, 0).otherwise(
        rounded_percent.cast("int") + is_above.cast("int")
    )


def pareto_cut(
    df: DataFrame,
    value: str,
    tiebreakers: Sequence[str],
    groups: Sequence[str] = (),
    also_sum: Sequence[str] = (),
    share: float = PARETO_SHARE,
) -> DataFrame:
    """Return `cumulative_share` filtered by `within_share`, for a few large groups with non-null keys.

    Most rows are in the long tail and need no sorting. A histogram of the values provides the totals
    and a lower bound on the cutoff value, so only the rows above that bound are shuffled and ranked.
    """
    summary_df = pin(_compute_totals_and_tail_band(df, value, groups, also_sum, share))
    is_above_tail = F.isnull("_tail_band") | (_log_band(value) > F.col("_tail_band"))
    candidates_df = (
        join_dimension(df, summary_df.select(*groups, "_tail_band"), groups)
        .filter(is_above_tail)
        .select(df.columns)
    )
    ranked_df = join_dimension(
        _rank_by_value(candidates_df, value, tiebreakers, groups),
        summary_df.drop("_tail_band"),
        groups,
    )
    return _add_cumulative_share(ranked_df).filter(within_share(share))


def _group_sum_columns(value: str, also_sum: Sequence[str]) -> dict[str, str]:
    return {"group_value": value, **{f"group_{column}": column for column in also_sum}}


def _rank_by_value(
    df: DataFrame,
    value: str,
    tiebreakers: Sequence[str],
    groups: Sequence[str],
    **extra_scans: WindowScan,
) -> DataFrame:
    order_by = [descending(value), *map(nulls_last, tiebreakers)]
    return ordered_window(
        df,
        groups,
        order_by,
        position=row_number(),
        running_value=running_sum(value),
        **extra_scans,
    )


def _add_cumulative_share(ranked_df: DataFrame) -> DataFrame:
    return ranked_df.withColumn("cum_share", ratio("running_value", "group_value"))


def _log_band(value: str) -> Column:
    """Bucket a value into one of at most a few thousand logarithmic bands. Non-positive values go in the lowest."""
    return F.coalesce(F.floor(F.log2(value) * _BANDS_PER_DOUBLING), F.lit(-(2**31)))


def _compute_totals_and_tail_band(
    df: DataFrame,
    value: str,
    groups: Sequence[str],
    also_sum: Sequence[str],
    share: float,
) -> DataFrame:
    """Compute each group's totals and `_tail_band`, the highest band that starts beyond `share`, if any.

    Negative values bring the cumulative share back down to 1 at the end, so there is no tail if `share` >= 1.
    """
    sum_columns = _group_sum_columns(value, also_sum)
    grouped_by_band = df.groupBy(*groups, _log_band(value).alias("_band"))
    histogram_df = grouped_by_band.agg(
        *[F.sum(column).alias(name) for name, column in sum_columns.items()]
    )
    group_window = Window.partitionBy(*groups)
    higher_bands_window = group_window.orderBy(F.desc("_band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sum_above, total = (
        F.sum("group_value").over(window)
        for window in (higher_bands_window, group_window)
    )
    is_tail = F.lit(share < 1) & (share_excess(sum_above, total, share) > 0)
    tagged_df = histogram_df.withColumn("_tail", F.when(is_tail, F.col("_band")))
    return tagged_df.groupBy(*groups).agg(
        F.max("_tail").alias("_tail_band"),
        *[F.sum(name).alias(name) for name in sum_columns],
    )
