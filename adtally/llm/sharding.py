"""Partition a corpus into size-bounded shards by extendible hashing, using only SQL functions.

A bucket holds the rows whose key hashes share a bit prefix. All rows start in one bucket, and an oversized bucket
is split on the next bit without affecting the others (Fagin, Nievergelt, Pippenger and Strong,
"Extendible hashing", 1979). As the corpus grows, a shard either keeps its rows or is split in place, and the
prefix directory maps each key to its shard. The hash is the first 60 bits of the MD5 of the key cast to a string.

Splits are computed from aggregated byte counts, several bits at a time, without shuffling the full rows.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.ordered import ordered_window, row_number
from adtally.operators.skew import join_dimension
from adtally.sources.scratch import pin

SHARD_BYTES = 16 * 2**20
HASH_BITS = 60

# Number of additional hash bits examined per iteration for buckets that are still oversized.
_STRIDE = 8
_BUCKET_COLUMNS = ("depth", "prefix", "bucket_rows", "bucket_bytes", "largest_row")


@dataclass(frozen=True)
class ShardDirectory:
    """Non-empty buckets grouped by level. Each level holds its maximum depth and the buckets it adds."""

    levels: list[tuple[int, DataFrame]]
    key: Column
    size: Column
    max_bytes: int

    def buckets(self) -> DataFrame:
        """Return one row per bucket with `depth`, `prefix`, `bucket_rows`, `bucket_bytes` and `largest_row`."""
        return reduce(DataFrame.union, [buckets for _, buckets in self.levels])


def build_directory(
    df: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> ShardDirectory:
    """Split buckets until each fits in `max_bytes` or holds a single hash value and cannot be split further.

    `size` defaults to the UTF-8 byte length of `text`. A null size counts as 0, and a null key as the empty string.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = F.coalesce(
        (F.octet_length("text") if size is None else size).cast("long"), F.lit(0)
    )
    pending_df = pin(df.select(key_hash(F.col(key)).alias("hash"), size.alias("bytes")))
    total_bytes = pending_df.agg(F.sum("bytes")).first()[0] or 0
    # Use two more bits than a uniform distribution would need, so one iteration is almost always enough.
    min_depth = 0
    max_depth = math.ceil(math.log2(max(total_bytes / max_bytes, 1))) + 2
    levels = []
    while True:
        reachable_df = pin(
            _find_reachable_buckets(pending_df, min_depth, max_depth, max_bytes)
        )
        levels.append(
            (max_depth, reachable_df.filter(~F.col("splits")).select(*_BUCKET_COLUMNS))
        )
        oversized_df = reachable_df.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("prefix")
        if oversized_df.isEmpty():
            return ShardDirectory(levels, F.col(key), size, max_bytes)
        prefixed_df = pending_df.withColumn(
            "prefix", _hash_prefix(F.col("hash"), max_depth)
        )
        pending_df = pin(
            join_dimension(prefixed_df, oversized_df, ["prefix"], "left_semi").drop(
                "prefix"
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _STRIDE, HASH_BITS)


def assign_shards(df: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add `n_bytes`, `shard` and the shard's `depth` to the rows that `directory` was built from.

    Shard names are `s` plus the binary prefix, such as `s0110`. Rows with the same key share a shard unless they
    alone exceed the limit, in which case they spill, duplicates included, into `s0110-0`, `s0110-1` and so on.
    A shard exceeds the limit only if it consists of a single oversized row. Existing columns with these three
    names are replaced, all others pass through, and empty input gives empty output.
    """
    hashed_df = df.select(F.struct("*"), key_hash(directory.key), directory.size).toDF(
        "row", "hash", "bytes"
    )
    for depth, buckets in directory.levels:
        slots = pin(
            _build_directory_slots(buckets, depth).withColumnRenamed(
                "bucket", f"bucket_{depth}"
            )
        )
        hashed_df = join_dimension(
            hashed_df.withColumn("slot", _hash_prefix(F.col("hash"), depth)),
            slots,
            ["slot"],
        )
    bucket = F.coalesce(*[f"bucket_{depth}" for depth, _ in directory.levels])
    hashed_df = hashed_df.select("row", "hash", "bytes", bucket.alias("bucket")).select(
        "row", "hash", "bytes", "bucket.*"
    )

    shard_name = F.concat(
        F.lit("s"), F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    )
    result = hashed_df.withColumn("shard", shard_name)
    overflows = (F.col("bucket_bytes") > directory.max_bytes) & (
        F.col("bucket_rows") > 1
    )
    if not directory.buckets().filter(overflows).isEmpty():
        result = result.filter(~overflows).unionByName(
            _assign_overflow_shards(result.filter(overflows), directory.max_bytes)
        )
    input_columns = [
        F.col("row")[column].alias(column)
        for column in df.drop("n_bytes", "shard", "depth").columns
    ]
    return result.select(
        *input_columns, F.col("bytes").alias("n_bytes"), "shard", "depth"
    )


def write_shards(
    df: DataFrame, path: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> None:
    """Write one Parquet file per shard under `path/shards`, then the bucket metadata to `path/directory`."""
    directory = build_directory(df, max_bytes, key)
    assign_shards(df, directory).repartition("shard").write.partitionBy(
        "shard"
    ).parquet(f"{path}/shards")
    directory.buckets().write.parquet(f"{path}/directory")


def key_hash(key: Column) -> Column:
    """Return the 60-bit hash that determines a key's shard."""
    digest = F.md5(F.coalesce(key.cast("string"), F.lit("")))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("long")


def _hash_prefix(hash_column: Column, depth: int) -> Column:
    return F.shiftright(hash_column, HASH_BITS - depth)


def _find_reachable_buckets(
    pending_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return buckets in the depth range that are the root or whose parent splits, each with its own `splits` flag."""
    prefix_stats = pending_df.groupBy(
        _hash_prefix(F.col("hash"), max_depth).alias("cell")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    exploded_df = prefix_stats.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    buckets = exploded_df.groupBy(
        "depth", F.expr(f"shiftright(cell, {max_depth} - depth)").alias("prefix")
    ).agg(
        F.sum("rows").alias("bucket_rows"),
        F.sum("bytes").alias("bucket_bytes"),
        F.max("largest").alias("largest_row"),
        (F.min("lowest") < F.max("highest")).alias("divisible"),
    )
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splittable = F.col("divisible") | (F.count("*").over(sibling_window) > 1)
    parent_splits = (
        F.sum("bucket_bytes").over(sibling_window) > max_bytes
    ) & parent_splittable
    flagged_df = buckets.withColumns(
        {
            "reached": (F.col("depth") == 0) | parent_splits,
            "splits": (F.col("bucket_bytes") > max_bytes) & F.col("divisible"),
        }
    )
    return flagged_df.filter("reached").select(*_BUCKET_COLUMNS, "splits")


def _build_directory_slots(buckets: DataFrame, depth: int) -> DataFrame:
    """Build one directory level, mapping each `depth`-bit prefix to the bucket that covers it."""
    slot_range = f"sequence(shiftleft(prefix, {depth} - depth), shiftleft(prefix + 1, {depth} - depth) - 1)"
    return buckets.select(
        F.explode(F.expr(slot_range)).alias("slot"),
        F.struct(*_BUCKET_COLUMNS).alias("bucket"),
    )


def _assign_overflow_shards(overflow_df: DataFrame, max_bytes: int) -> DataFrame:
    """Split rows with the same hash into overflow shards, sized as if every row were as big as the largest."""
    hashed_df = overflow_df.withColumn("content", F.xxhash64(F.to_json("row")))
    ranked_df = ordered_window(hashed_df, ["hash"], ["content"], place=row_number())
    overflow_index = F.expr(f"(place - 1) div greatest({max_bytes} div largest_row, 1)")
    return ranked_df.withColumn(
        "shard", F.concat_ws("-", "shard", overflow_index)
    ).drop("content", "place")
