import math

import numpy as np
import pytest

from adtally.llm.embedding_dedup import find_near_duplicate_vectors
from adtally.llm.projections import CollisionCounting
from tests.llm.support import (
    create_df,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_at_threshold_with_few_false_positives(recall):
    rng = np.random.default_rng(0)
    lsh = CollisionCounting(recall=recall)
    originals = normalize_vectors(rng.standard_normal((1000, 64)))
    near_duplicates = rotate_vectors(originals, 0.98, rng)
    left, right = lsh.candidates(np.vstack([originals, near_duplicates]))
    is_candidate = np.isin(np.arange(1000), left[right - left == 1000])
    cuts = lsh.cuts(10**9)
    shares_cell = (
        lsh.cells(originals, *cuts) == lsh.cells(near_duplicates, *cuts)
    ).any(axis=1)
    assert (is_candidate & shares_cell).mean() >= recall - 3 * math.sqrt(
        recall * (1 - recall) / 1000
    )
    assert len(left) < 3000


@pytest.mark.parametrize(
    "cell_vectors", [1024, 24], ids=["one cell", "many cells and tiles"]
)
def test_near_duplicates_match_brute_force(spark, cell_vectors):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((40, 16)))
    chain = [base_vectors[:1]]
    for _ in range(15):
        chain.append(rotate_vectors(chain[-1], 0.982, rng))
    cluster = rotate_vectors(np.repeat(base_vectors[1:2], 80, axis=0), 0.99, rng)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            cluster,
            cluster[:5],
            3 * cluster[:5],
            rotate_vectors(base_vectors, 0.979, rng),
            base_vectors[:9],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = np.arange(len(vectors)) >= len(vectors) - 9
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    expected = [
        (n, num_matches - 1, component[n], component[n] == n)
        for n, num_matches in zip(ids, adjacency.sum(axis=1))
    ]

    vectors_df = create_df(
        spark, SCHEMA, list(zip(ids, vectors.tolist(), labels.astype(int).tolist()))
    )
    lsh = CollisionCounting(recall=0.999999, cell_vectors=cell_vectors)
    assert_rows(find_near_duplicate_vectors(vectors_df, lsh), None, expected)


def test_handles_edge_case_vectors(spark, as_if_huge):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [-1.0, 0.0], 1),
    ]
    singletons = [(n, 0, n, True) for n, _, _ in rows] + [(None, 0, None, True)]
    rows += [
        (None, [1.0, 0.0], 1),
        (30, [1e-300, 0.0], 1),
        (31, [1e300, -0.0], 1),
        *[(32, [1.0, 0.0], 1)] * 2,
    ]
    expected = singletons + [(n, 3, 30, n == 30) for n in (30, 31, 32, 32)]
    assert_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_df(spark, SCHEMA, rows))
        ),
        None,
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_df(spark, SCHEMA, [])).count() == 0
