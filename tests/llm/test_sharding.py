import hashlib
import random
import re
from collections import Counter
from pathlib import Path

from adtally.llm.sharding import assign_shards, build_directory, write_shards
from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan, collect_rows


def shard_documents(docs, max_bytes):
    return assign_shards(docs, build_directory(docs, max_bytes))


def split_shards_naive(sizes, max_bytes, prefix=""):
    if sum(sizes.values()) <= max_bytes or len(sizes) == 1:
        return [(doc_id, f"s{prefix}") for doc_id in sizes]
    buckets = {"0": {}, "1": {}}
    for doc_id, size in sizes.items():
        buckets[
            f"{int(hashlib.md5(str(doc_id).encode()).hexdigest(), 16):0128b}"[
                len(prefix)
            ]
        ][doc_id] = size
    return [
        row
        for bit, bucket in buckets.items()
        for row in split_shards_naive(bucket, max_bytes, prefix + bit)
    ]


def test_splits_only_oversized_buckets(spark, as_if_huge):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "é" * 3000,
        *["x" * rng.choice([1, 5, 9, 9, 9, 400]) for _ in range(800)],
    ]
    result = shard_documents(create_documents_df(spark, texts), 1000)
    expected = split_shards_naive(
        {n: len((text or "").encode()) for n, text in enumerate(texts)}, 1000
    )
    assert_rows(result, "doc_id shard", expected)
    assert len({len(shard) for _, shard in expected}) > 3
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_oversized_key_uses_overflow_shards(spark):
    rows = (
        [(7, "x" * 30)] * 10
        + [(None, "y" * 60)] * 3
        + [(n, "z" * 10) for n in range(20, 40)]
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "'stale' AS shard"
    )
    result = shard_documents(docs, 100).toArrow()
    assert result.column_names == [*docs.columns[:-1], "n_bytes", "shard", "depth"]
    assert_rows(result, "doc_id text", rows)
    shard_sizes = Counter()
    for shard, size in collect_rows(result, "shard n_bytes"):
        shard_sizes[shard] += size
    assert max(shard_sizes.values()) <= 100
    assert sorted(size for shard, size in shard_sizes.items() if "-" in shard) == [
        30,
        60,
        60,
        60,
        90,
        90,
        90,
    ]


def test_writes_one_file_per_shard(spark, output):
    write_shards(create_documents_df(spark, ["x" * 10] * 50), output, max_bytes=120)
    expected = split_shards_naive(dict.fromkeys(range(50), 10), 120)
    assert_rows(spark.read.parquet(f"{output}/shards"), "doc_id shard", expected)
    num_shards = len({shard for _, shard in expected})
    assert len(list(Path(output).glob("shards/*/*.parquet"))) == num_shards
    assert spark.read.parquet(f"{output}/directory").count() == num_shards


def test_handles_empty_input(spark):
    assert shard_documents(create_documents_df(spark, []), 10).count() == 0
