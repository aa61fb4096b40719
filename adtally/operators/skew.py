"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.sizing import (
    has_large_input,
    get_hot_key_threshold,
    estimate_num_partitions,
    get_shuffle_partitions,
    will_broadcast,
)
from adtally.sources.scratch import pin

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALT_COLUMN = "_salt"


class _KeySample(NamedTuple):
    hot: list[int]
    row_count: float


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys reliably."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(spark))


def hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the `xxhash64` of each key that reaches the hot key threshold and exceeds half a shuffle partition.

    This gives at most two hot keys per partition. Counts are estimated from a sample; errors only affect performance.
    """
    return _sample_keys(df, keys).hot


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], keyed_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by `keys` so that a finer-grained aggregation and a window over the keys share one shuffle.

    Each aggregation task holds nearly all its rows in memory, at many times the shuffle size that Spark uses to
    coalesce partitions. The partition count is therefore set explicitly from the estimated row count.

    If any key is hot, repartitioning is skipped so that partial aggregation reduces it before the shuffle.
    See `join_dimension` for `keyed_like`.
    """
    if not has_large_input(df):
        return df
    hot_hashes, row_count = _sample_keys(df if keyed_like is None else keyed_like, keys)
    return (
        df
        if hot_hashes
        else df.repartition(estimate_num_partitions(df.sparkSession, row_count), *keys)
    )


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed `df` to a dimension table of any size with few rows per key.

    Spark broadcasts a dimension that is below the broadcast threshold. Otherwise, hot keys are salted across
    all partitions and only their dimension rows are replicated. Pass `keyed_like` to detect hot keys from a
    table that has the same keys as `df` but is cheaper to scan.

    `how` is left, inner, left_semi or left_anti, and the columns of `df` come first. If `keys` is empty, the
    dimension must have exactly one row, whose columns are added to every row through a scalar subquery.
    """
    keys = list(keys)
    if not keys:
        dim_scalar = dim_df.select(F.struct(*dim_df.columns)).scalar()
        return df.withColumn("_only_row", dim_scalar).select(*df.columns, "_only_row.*")
    hot_hashes = (
        []
        if will_broadcast(dim_df)
        else hot_key_hashes(df if keyed_like is None else keyed_like, keys)
    )
    joined = (
        _salted_join(df, dim_df, keys, how, hot_hashes)
        if hot_hashes
        else df.join(dim_df, keys, how)
    )
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))


def join_totals(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join `df` to totals aggregated by the same keys, using `join_dimension`.

    Spark cannot split a skewed partition in a join that reads directly from such an aggregation. Once materialized,
    small totals are broadcast; otherwise Spark can split skewed groups, even those below the salting threshold.
    """
    return join_dimension(df, pin(totals), keys, "inner")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed, salting each hot key on a side where it is hot."""
    hot_hashes = hot_key_hashes(right, keys)
    if not hot_hashes:
        return join_dimension(left, right, keys, "inner")
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    right_hot_joined = _salted_join(
        right.filter(is_hot), left, list(keys), "inner", hot_hashes
    )
    return join_dimension(left, right.filter(~is_hot), keys, "inner").unionByName(
        right_hot_joined
    )


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> _KeySample:
    """Return the hot key hashes and estimated row count. The count is 0 if the input is too small to have hot keys."""
    if not has_large_input(df):
        return _KeySample([], 0)
    threshold = get_hot_key_threshold(df.sparkSession)
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    fraction = get_sample_fraction(df.sparkSession)
    sample = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("hash"))
    )
    counts = (
        sample.rollup("hash").count().filter(F.col("count") >= threshold * fraction)
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
    sample_size = top_counts.pop(None, 0)
    hot_hashes = [
        key_hash
        for key_hash, count in top_counts.items()
        if count * max_hot_keys > sample_size
    ]
    return _KeySample(hot_hashes, sample_size / fraction)


def _salted_join(
    df: DataFrame, dim_df: DataFrame, keys: list[str], how: str, hot_hashes: list[int]
) -> DataFrame:
    num_salts = get_shuffle_partitions(df.sparkSession)
    is_hot = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    ).isin(hot_hashes)
    # Salt by partition ID because, unlike a random salt, it is stable across task retries.
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    dim_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = df.withColumn(_SALT_COLUMN, row_salt)
    return salted.join(
        dim_df.withColumn(_SALT_COLUMN, dim_salts), [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)
