import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm.arrays import lengths_to_offsets
from adtally.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from adtally.llm.partenum import PartEnum
from adtally.llm.shingles import ShingleSets, build_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_brute_force(rows):
    sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    ids_by_size = sorted(
        (doc_id for doc_id in sets if sets[doc_id]),
        key=lambda doc_id: len(sets[doc_id]),
    )
    candidates = (
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if 100 * len(sets[a]) >= 80 * len(sets[b])
    )
    edges = [
        (a, b)
        for a, b in candidates
        if 180 * len(sets[a] & sets[b]) >= 80 * (len(sets[a]) + len(sets[b]))
    ]
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_connected_components(sets, edges).items()
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with near-threshold pairs, a transitive chain, many edits of one text and shared boilerplate."""
    rng = random.Random(9)

    def mutate(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"x{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    texts = []
    for num_shingles in (1, 4, 5, 8, 10, 15, 25, 40, 65, 100, 500):
        base = generate_words(rng, num_shingles + 4)
        texts += [base, base[: 4 + num_shingles * 4 // 5]]
        base = generate_words(rng, num_shingles + 5)
        texts += [base, base[: 4 + num_shingles * 4 // 5]]
    chain_words = generate_words(rng, 400)
    template = generate_words(rng, 120)
    boilerplate = generate_words(rng, 60)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [mutate(template, rng.randint(0, 4)) for _ in range(120)]
    texts += [
        copy
        for _ in range(10)
        for copy in (lambda variant: [variant, mutate(variant, 1)])(mutate(template, 4))
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(3, 40)) for _ in range(60)]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["A  b\tC", "a b c", "É", "é", "a " * 9, "a " * 5]
    )
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def test_shingle_counts_match_reference(corpus):
    texts = [text or "" for _, text in corpus]
    assert list(build_shingle_sets(pa.array(texts), 5).sizes) == [
        len(get_shingles(text)) for text in texts
    ]
    assert list(build_shingle_sets(pa.array([""]), 5).sizes) == [0]


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(50), PartEnum(95, 4, 2), PartEnum(100), PartEnum(70, 1, 0)],
)
def test_shared_signatures_exceed_spare_count_at_similarity_threshold(scheme):
    rng = np.random.default_rng(3)
    for union_size in [*range(1, 300), 1000, 5000]:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        hamming_distance = union_size - -(-union_size * scheme.percent // 100)
        for num_right_only in {0, hamming_distance // 2}:
            pair = [
                np.sort(hashes[num_right_only:]),
                np.sort(hashes[: union_size - hamming_distance + num_right_only]),
            ]
            sets = ShingleSets(
                np.concatenate(pair), lengths_to_offsets(np.array(list(map(len, pair))))
            )
            set_ids, bands, signatures = scheme.signatures(sets)
            band = np.searchsorted(scheme.band_tops, sets.sizes.min())
            shared = np.intersect1d(
                *(signatures[(set_ids == side) & (bands == band)] for side in (0, 1))
            )
            spare_counts = scheme.spare(sets.sizes, np.array([band, band]))
            assert 0 <= spare_counts.min() <= spare_counts.max() < len(shared)


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(block_shingles=1500)], ids=["roomy", "crowded"]
)
def test_near_duplicate_groups_match_brute_force(spark, corpus, join):
    assert_rows(
        find_near_duplicate_groups(create_documents_df(spark, corpus), join),
        None,
        cluster_brute_force(corpus),
    )


def test_drop_near_duplicates_handles_edge_cases(spark, as_if_huge):
    rng = random.Random(1)
    long_text, text_a, text_b = (
        " ".join(generate_words(rng, num_words)) for num_words in (100_000, 50, 50)
    )
    expected = [
        (1, long_text),
        (3, long_text[:300_000]),
        (4, None),
        (5, ""),
        (None, text_a),
        (6, text_a),
        (6, text_a),
    ]
    duplicates = [
        (2, long_text + " more"),
        (7, text_a),
        (7, text_b),
        (8, text_b + " more"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, expected + duplicates))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(result, "doc_id text", expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
