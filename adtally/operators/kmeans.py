"""Deterministic k-means whose result is independent of partitioning and row order.

A good result needs many restarts, so they all run together over all points. K-means++ initialisation takes k
aggregations, and each Lloyd iteration takes one more, producing one row per restart and cluster.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.errors import JobError
from adtally.functions.numbers import deterministic_uniform

# Sum coordinates and distances in fixed point (millionths) so that totals are independent of row order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class _RestartState:
    centres: np.ndarray
    # The previous iteration's centroids, set only if `centres` holds the means of their clusters.
    previous: np.ndarray | None = None


def kmeans(
    df: DataFrame,
    id_column: str,
    k: int,
    seed: int = 42,
    num_restarts: int = 16,
    tolerance: float = 0.01,
    max_iterations: int = 200,
) -> DataFrame:
    """Add a zero-based `cluster` for each row's `point`, a centred and standardised array of doubles.

    A restart converges when the fraction of points closer to another cluster's mean than to their own is at most
    `tolerance`. The restart with the lowest sum of squared distances is selected. Raises `JobError` if any restart
    has not converged after `max_iterations`. No cluster is empty, and there are fewer than `k` clusters only if
    there are fewer than `k` distinct points. Every iteration reads `df`, so materialise it with `pin` first.
    """
    first_row = df.select("point").first()
    if first_row is None:
        return df.withColumn("cluster", F.lit(0))
    shape = k, len(first_row["point"])
    active_restarts = {
        restart_id: _RestartState(np.zeros((0, shape[1])))
        for restart_id in range(num_restarts)
    }
    converged_restarts: list[tuple[float, int, np.ndarray]] = []
    for _ in range(max_iterations):
        active_restarts = _init_missing_centroids(
            df, id_column, active_restarts, shape, seed
        )
        for restart_id, (means, reassigned_fraction, cost) in _run_lloyd_iteration(
            df, active_restarts, shape
        ).items():
            state = active_restarts.pop(restart_id)
            if state.previous is not None and reassigned_fraction <= tolerance:
                converged_restarts.append((cost, restart_id, state.previous))
            else:
                active_restarts[restart_id] = _RestartState(
                    means, state.centres if len(means) == len(state.centres) else None
                )
        if not active_restarts:
            best_df = _replicate_per_restart(
                df, {0: _RestartState(min(converged_restarts)[2])}, shape
            )
            return best_df.select(
                *df.columns,
                _nearest_centroid("_centres", shape)["cluster"].alias("cluster"),
            )
    raise JobError(f"k-means has not settled after {max_iterations} passes")


def _init_missing_centroids(
    df: DataFrame,
    id_column: str,
    restarts: dict[int, _RestartState],
    shape: tuple[int, int],
    seed: int,
) -> dict[int, _RestartState]:
    """Sample each restart's missing centroids with probability proportional to squared distance (k-means++)."""
    while incomplete := {
        restart_id: state
        for restart_id, state in restarts.items()
        if len(state.centres) < shape[0]
    }:
        weight = F.when(F.col("_size") == 0, 1.0).otherwise(
            _nearest_centroid("_centres", shape)["distance"]
        )
        candidates_df = (
            _replicate_per_restart(df, incomplete, shape)
            .withColumn("_weight", weight)
            .filter(f"_weight > {shape[1] / _FIXED_POINT_SCALE**2}")
        )
        sampling_key = -F.log1p(
            -deterministic_uniform([id_column, "_start", "_size"], seed, 0, 1)
        ) / F.col("_weight")
        sampled_df = candidates_df.groupBy("_start").agg(
            *[F.min_by(F.col("point")[dim], sampling_key) for dim in range(shape[1])]
        )
        updated = {
            restart_id: _RestartState(np.vstack([restarts[restart_id].centres, point]))
            for restart_id, *point in sampled_df.collect()
        }
        if not updated:
            break
        restarts = restarts | updated
    return restarts


def _run_lloyd_iteration(
    df: DataFrame, restarts: Mapping[int, _RestartState], shape: tuple[int, int]
) -> dict[int, tuple[np.ndarray, float, float]]:
    """Return the means of non-empty clusters, the fraction of reassigned points and the cost for each restart."""
    assigned_df = _replicate_per_restart(df, restarts, shape).select(
        "_start",
        "point",
        _nearest_centroid("_centres", shape).alias("now"),
        _nearest_centroid("_previous", shape).alias("before"),
    )
    sum_columns = [
        F.col("now.distance"),
        *[F.col("point")[dim] for dim in range(shape[1])],
    ]
    totals_df = assigned_df.groupBy("_start", "now.cluster").agg(
        F.count("*"),
        F.count_if(F.col("now.cluster") != F.col("before.cluster")),
        *[
            F.sum(F.rint(value * _FIXED_POINT_SCALE).cast("long").cast("decimal(18)"))
            for value in sum_columns
        ],
    )
    totals = np.array(sorted(totals_df.collect()), float)
    results = {}
    for restart_id in restarts:
        _, _, sizes, reassigned_counts, costs, *coordinate_sums = totals[
            totals[:, 0] == restart_id
        ].T
        results[restart_id] = (
            (np.array(coordinate_sums) / sizes / _FIXED_POINT_SCALE).T,
            reassigned_counts.sum() / sizes.sum(),
            costs.sum(),
        )
    return results


def _replicate_per_restart(
    df: DataFrame, restarts: Mapping[int, _RestartState], shape: tuple[int, int]
) -> DataFrame:
    """Replicate each row per restart. Centroids are passed as data so that iterations reuse the generated code."""

    def flatten(centroids: np.ndarray | None) -> list[float]:
        # Pad to k centroids by repeating them. Ties go to the lowest index, so a duplicate is never selected.
        return np.resize([] if centroids is None else centroids, shape).ravel().tolist()

    restart_records = [
        {
            "_start": restart_id,
            "_size": len(state.centres),
            "_centres": flatten(state.centres),
            "_previous": flatten(state.previous),
        }
        for restart_id, state in restarts.items()
    ]
    schema = "array<struct<_start: int, _size: int, _centres: array<double>, _previous: array<double>>>"
    return df.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(restart_records)), schema))
    )


def _nearest_centroid(centroids_column: str, shape: tuple[int, int]) -> Column:
    """Return a struct with the squared `distance` to a restart's nearest centroid and its `cluster` index."""
    k, num_dims = shape

    def build_candidate_sql(cluster: int) -> str:
        distance_sql = " + ".join(
            f"pow(point[{dim}] - {centroids_column}[{cluster * num_dims + dim}], 2)"
            for dim in range(num_dims)
        )
        return f"struct({distance_sql} AS distance, {cluster} AS cluster)"

    return F.expr(f"array_min(array({', '.join(map(build_candidate_sql, range(k)))}))")
