"""Distributed quantiles that Spark's built-in aggregates either lack or compute in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.numbers import as_double
from adtally.operators.ordered import group_sum, ordered_window, running_sum
from adtally.operators.prepare import union_all
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.sources.scratch import pin

_NUM_BANDS = 256


def median_thresholds(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute `<column>_threshold` per group: the smallest value at or above the column's exact median.

    No value lies between the median and the threshold, so both split the rows in the same way. Rows are
    aggregated into counts per value first, so only distinct values are sorted.
    """
    values_df = df.unpivot(list(groups), list(columns), "column", "value")
    counts_df = pin_if_large(values_df.groupBy(*groups, "column", "value").count())
    ranked_df = ordered_window(
        counts_df,
        [*groups, "column"],
        ["value"],
        so_far=running_sum("count"),
        size=group_sum("count"),
    )
    upper_half_df = ranked_df.filter(F.col("so_far") * 2 > F.col("size"))
    threshold_exprs = [
        F.min(F.when(F.col("column") == c, F.col("value"))).alias(f"{c}_threshold")
        for c in columns
    ]
    return upper_half_df.groupBy(*groups).agg(*threshold_exprs)


def approx_mass_cutoff(
    df: DataFrame, value: str, groups: Sequence[str], share: float, tolerance: float
) -> DataFrame:
    """Find a `cutoff` per group such that the positive values at or above it make up about `share` of their sum.

    Values above the cutoff account for at most `share + tolerance` of the sum, and values at or above it for at
    least `share - tolerance`. Also returns the exact `row_count` and `total`. Group keys must not be null.

    Input rows are never sorted or shuffled. They are aggregated into a histogram of narrow bands, and the cutoff
    is an edge of the band in which the cumulative share reaches `share`. If neither edge is within tolerance,
    that band is subdivided and the search repeats.
    """
    values_df = df.select(*groups, value, as_double(value).alias("x"))
    banded_df = values_df.withColumns(
        {"band": F.floor(F.log2("x") * _NUM_BANDS), "above": F.lit(0.0)}
    )
    group_window = Window.partitionBy(*groups)
    group_totals = {
        "row_count": F.sum("band_rows").over(group_window),
        "total": F.sum("mass").over(group_window),
    }
    histogram_df = _compute_histogram(banded_df, value, [*groups, "above"]).withColumns(
        group_totals
    )

    resolved_dfs = []
    while True:
        cutoff_band_df = pin(_find_cutoff_band(histogram_df, groups, share, tolerance))
        resolved_dfs.append(
            cutoff_band_df.filter("cutoff IS NOT NULL").select(
                *groups, "row_count", "total", "cutoff"
            )
        )
        unresolved_df = cutoff_band_df.filter("cutoff IS NULL")
        if unresolved_df.isEmpty():
            return union_all(resolved_dfs)
        in_band_df = join_dimension(values_df, unresolved_df, groups, "inner").filter(
            "x BETWEEN low AND high"
        )
        sub_band = F.floor(
            (F.col("x") - F.col("low")) / (F.col("high") - F.col("low")) * _NUM_BANDS
        )
        histogram_df = _compute_histogram(
            in_band_df.withColumn("band", sub_band),
            value,
            [*groups, "above", "row_count", "total"],
        )


def _compute_histogram(
    banded_df: DataFrame, value: str, keys: Sequence[str]
) -> DataFrame:
    return banded_df.groupBy(*keys, "band").agg(
        F.count("*").alias("band_rows"),
        F.sum(value).alias("mass"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )


def _find_cutoff_band(
    histogram_df: DataFrame, groups: Sequence[str], share: float, tolerance: float
) -> DataFrame:
    """Return each group's highest band that reaches `share`, with the share of all higher values in `above`."""
    descending_window = Window.partitionBy(*groups).orderBy(F.desc("band"))
    cum_share = F.col("above") + as_double(
        F.sum("mass").over(descending_window)
    ) / as_double("total")
    is_lowest = F.lead("band").over(descending_window).isNull()
    candidates_df = histogram_df.withColumns(
        {"through": cum_share, "is_lowest": is_lowest}
    )
    candidates_df = candidates_df.filter(
        (F.col("through") >= share) | F.col("is_lowest")
    )
    cutoff_band_df = candidates_df.withColumn(
        "place", F.row_number().over(descending_window)
    ).filter("place = 1")
    cutoff_band_df = cutoff_band_df.withColumn(
        "above", F.col("through") - as_double("mass") / as_double("total")
    )
    is_low_edge_valid = (F.col("through") <= share + tolerance) | (
        F.col("low") == F.col("high")
    )
    cutoff = F.when(is_low_edge_valid, F.col("low")).when(
        F.col("above") >= share - tolerance, F.col("high")
    )
    return cutoff_band_df.select(
        *groups, "row_count", "total", "above", "low", "high", cutoff.alias("cutoff")
    )
