import bisect
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtally.llm.pack_plan import (
    best_fit_decreasing,
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_layouts,
)
from adtally.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from adtally.llm.recipe import PACKING_TOKENIZER
from adtally.llm.tokens import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same, collect_rows


def generate_histograms():
    rng = np.random.default_rng(6)
    for count in (0, 1, 40, 5000):
        for lengths in (
            rng.integers(1, 129, count),
            rng.geometric(0.03, count),
            rng.integers(1, 9, count),
        ):
            yield np.bincount(np.minimum(lengths, 128), minlength=129)


def count_sequences_naive(histogram):
    capacity, free_space = len(histogram) - 1, []
    for length in np.repeat(np.arange(capacity + 1), histogram)[::-1]:
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_contiguous(packed, capacity):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed, "sequence_id offset length")
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return len(token_counts)


@pytest.mark.parametrize("histogram", list(generate_histograms()))
def test_plan_covers_all_chunks_within_tolerance_of_best_fit(histogram):
    layouts = plan_layouts(histogram)
    chunk_counts = Counter()
    for contents, repeats in layouts:
        assert repeats > 0 and sum(length * count for length, count in contents) <= 128
        for length, count in contents:
            chunk_counts[length] += count * repeats
    assert [chunk_counts[length] for length in range(129)] == list(histogram)
    baseline_count = count_sequences_naive(histogram)
    assert (
        sum(layout.repeats for layout in best_fit_decreasing(histogram))
        == baseline_count
    )
    assert sum(layout.repeats for layout in layouts) <= baseline_count * 1.002 + 1


def test_plan_finds_optimal_packing_missed_by_best_fit():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30]] = 10**9, 2 * 10**9
    assert (
        sum(layout.repeats for layout in best_fit_decreasing(histogram)) > 1.16 * 10**9
    )
    assert sum(layout.repeats for layout in plan_layouts(histogram)) == 10**9


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    histogram = np.random.default_rng(1).integers(0, 10_000, 65)
    patterns = enumerate_exact_patterns(histogram)
    design_matrix = np.array(
        [np.bincount(pattern, minlength=65)[1:] for pattern in patterns]
    )
    repeats = fit_repeat_counts(patterns, histogram)
    neg_gradient = design_matrix @ (histogram[1:] - repeats @ design_matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() <= 0.5
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    path = tokenizer_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (None, "no id"),
        *[(20 + n, " a" * n) for n in (14, 15, 16, 31, 32)],
    ]
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for index, stop in enumerate(range((len(ids) - 1) % 16 + 1, len(ids) + 1, 16)):
            chunk = ids[max(0, stop - 16) : stop]
            expected.append(
                (
                    doc_id,
                    index,
                    stop - len(chunk),
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )

    packed = pack_chunks(
        chunk_documents(
            with_conflicting_columns(create_documents_df(spark, rows, 2)), path, 2, 16
        ),
        16,
    ).toArrow()
    assert_rows(packed, "doc_id piece start length ids", expected)
    assert_contiguous(packed, 16)
    sequences = dict(
        collect_rows(
            assemble_sequences(spark.createDataFrame(packed)), "sequence_id ids"
        )
    )
    for sequence_id, offset, ids in collect_rows(packed, "sequence_id offset ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_if_huge):
    length = F.when(F.col("id") % 3 == 0, 7).otherwise(F.pmod(F.xxhash64("id"), 64) + 1)
    chunks_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length.alias("length")
    )
    packed = pack_chunks(chunks_df, 64).toArrow()
    assert (
        assert_contiguous(packed, 64) <= sum(packed["length"].to_pylist()) / 64 * 1.02
    )
    repacked_df = pack_chunks(
        with_conflicting_columns(chunks_df)
        .withColumn("offset", F.lit("stale"))
        .repartition(5),
        64,
    )
    assert_same(repacked_df.select(packed.column_names), packed)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_chunks(
            chunk_documents(
                create_documents_df(spark, [], 1), tokenizer_path(PACKING_TOKENIZER), 2
            )
        ).count()
        == 0
    )
    chunks_df = spark.createDataFrame(
        [(1, 0, 0), (1, 1, None), (1, 2, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(chunks_df, 8)
