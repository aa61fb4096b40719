"""Exact deduplication in two passes with a Bloom filter, using SQL functions only.

The first pass hashes every text into a counting Bloom filter and keeps the positions hit at least twice. The second
pass probes the filter. Rows that miss are guaranteed to have a unique text and skip the shuffle; only the remaining
duplicate candidates are shuffled and grouped by their full SHA-256.

Texts are duplicates if they are identical after removing ASCII whitespace; null text is treated as empty. The
duplicate with the most code points is kept, since it preserves the most formatting. Ties are broken by the smallest
`doc_id`, nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from adtally.operators.skew import join_totals
from adtally.sources.scratch import pin

WHITE_SPACE = " \t\n\x0b\x0c\r"


def duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the id kept for its group), `group_size`, `kept` and `text_sha256` for each row.

    Other columns are ignored, and empty input returns no rows. Fully identical rows each count towards
    `group_size` and have the same `kept` value, because that flag is based on the id.
    """
    candidates, unique = _split_fingerprints(docs, max_filter_bytes)
    groups = candidates.groupBy("text_sha256").agg(
        F.min_by("doc_id", _dedup_sort_key(F.col("length"), F.col("doc_id"))).alias(
            "keep_id"
        ),
        F.count("*").alias("group_size"),
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    with_groups = singletons.unionByName(
        join_totals(candidates, groups, ["text_sha256"])
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return with_groups.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return exactly one row per distinct text, with all columns unchanged. Identical rows are deduplicated too.

    A second Bloom filter on the candidate ids selects their rows without rehashing every text. Partial aggregation
    emits only the top-ranked row per text from each task, so heavily duplicated texts do not cause skew.
    """
    fingerprints, _ = _split_fingerprints(docs, max_filter_bytes)
    candidate_filter = BloomFilter.build(
        fingerprints, F.col("doc_id"), max_bytes=max_filter_bytes
    )
    candidates, unique = candidate_filter.split(docs, "doc_id")
    ranked = candidates.select(
        _digest().alias("digest"),
        _dedup_sort_key(_length(), F.col("doc_id")).alias("rank"),
        F.struct("*").alias("row"),
    )
    return unique.union(
        ranked.groupBy("digest")
        .agg(F.min_by("row", "rank").alias("row"))
        .select("row.*")
    )


def _split_fingerprints(
    docs: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint each row and split the result into duplicate candidates and rows known to be unique."""
    fingerprints = pin(
        docs.select("doc_id", _length().alias("length"), _digest().alias("text_sha256"))
    )
    duplicate_filter = BloomFilter.build(
        fingerprints, F.col("text_sha256"), at_least=2, max_bytes=max_filter_bytes
    )
    return duplicate_filter.split(fingerprints, "text_sha256")


def _digest() -> Column:
    text = F.coalesce("text", F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return F.sha2(text, 256)


def _length() -> Column:
    return F.coalesce(F.length("text"), F.lit(0))


def _dedup_sort_key(length: Column, doc_id: Column) -> Column:
    return F.struct(-length, doc_id.isNull(), doc_id)
