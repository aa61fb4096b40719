"""Proportional budget allocation with a floor and a ceiling on each share (water-filling)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import as_double, ratio
from adtally.operators.ordered import descending, group_sum, ordered_window, running_sum
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension


def allocate_within_bounds(
    df: DataFrame,
    groups: Sequence[str],
    weight: Column,
    floor: Column,
    ceiling: Column,
    stake: Column,
) -> DataFrame:
    """Return the rows with a non-null weight, adding `share` = level * weight, clamped to [floor, ceiling].

    Each group's level is chosen so that its shares sum to its budget, the total `stake` of all its rows. Rows
    with a null weight contribute to the budget but receive no share. If the bounds make the budget infeasible,
    every row is clamped to its bound. `weight` is a positive double; `floor`, `ceiling` and `stake` are decimals.
    """
    weighted_df = df.withColumns(
        {"_weight": weight, "_floor": floor, "_ceiling": ceiling, "_stake": stake}
    )
    with_level_df = join_dimension(
        weighted_df.filter(F.isnotnull("_weight")),
        pin_if_large(_solve_levels(weighted_df, groups)),
        groups,
    )
    share = F.least(
        F.greatest(F.col("_level") * F.col("_weight"), as_double("_floor")),
        as_double("_ceiling"),
    )
    return with_level_df.select(*df.columns, share.alias("share"))


def _solve_levels(weighted_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Solve for each group's `_level` in one ordered pass, without iterating.

    A group's spend is piecewise linear in the level, with a breakpoint wherever a row leaves its ceiling or
    reaches its floor. Running sums give the spend at each breakpoint, and the level is interpolated between the
    two breakpoints that bracket the budget. Levels are scanned in descending order so that small weights are
    accumulated first and are not lost in the rounding errors of large ones.
    """
    cumulative_df = ordered_window(
        _compute_breakpoints(weighted_df, groups),
        groups,
        [descending("level")],
        fixed_so_far=running_sum("fixed"),
        slope_so_far=running_sum("slope"),
        full_excess=group_sum("excess"),
    )
    level = F.col("level")
    excess = (
        as_double(F.col("full_excess") + F.col("fixed_so_far"))
        + F.col("slope_so_far") * level
    )
    excess_df = cumulative_df.filter(level.isNotNull()).select(
        *groups, level, excess.alias("excess")
    )

    is_over_budget = F.col("excess") > 0
    bracket_df = excess_df.groupBy(*groups).agg(
        F.min(F.when(is_over_budget, level)).alias("high"),
        F.min_by("excess", F.when(is_over_budget, level)).alias("over"),
        F.max(F.when(~is_over_budget, level)).alias("low"),
        F.max_by(-F.col("excess"), F.when(~is_over_budget, level)).alias("under"),
    )
    interpolated_level = F.col("low") + (F.col("high") - F.col("low")) * ratio(
        "under", F.col("under") + F.col("over")
    )
    return bracket_df.select(
        *groups, F.coalesce(interpolated_level, "low", "high").alias("_level")
    )


def _compute_breakpoints(weighted_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return each breakpoint `level` of the spend curve, with the change in its `fixed` term and its `slope`.

    The `excess` column sums to the group's spend over budget when every row is at its ceiling.
    """
    weight = F.col("_weight")
    floor = F.col("_floor")
    ceiling = F.col("_ceiling")

    def make_breakpoint(
        bound: Column, fixed: Column, slope: Column, excess: Column
    ) -> Column:
        level = (as_double(bound) / weight).alias("level")
        return F.struct(
            level, fixed.alias("fixed"), slope.alias("slope"), excess.alias("excess")
        )

    excess_at_ceiling = F.when(weight.isNotNull(), ceiling).otherwise(0) - F.col(
        "_stake"
    )
    breakpoints = F.array(
        make_breakpoint(ceiling, -ceiling, weight, excess_at_ceiling),
        make_breakpoint(floor, floor, -weight, F.lit(0)),
    )
    breakpoints_df = weighted_df.select(*groups, F.inline(breakpoints))
    if groups:
        return breakpoints_df
    # Without groups, so many breakpoints coincide that pre-aggregating them is worth a shuffle.
    return breakpoints_df.groupBy("level").agg(
        *[F.sum(name).alias(name) for name in ("fixed", "slope", "excess")]
    )
