"""Connected components of a graph, computed by iterative contraction.

Each iteration relabels every node with the lowest-ranked node it is known to be connected to, and drops the
resulting self-loops. Ranks are rehashed in each iteration, so the graph shrinks by a constant factor in
expectation and even a long path takes a logarithmic number of iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Each task first finds the components of its local
edges, so only a few iterations are usually needed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.skew import join_dimension
from adtally.sources.scratch import pin

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = 2_000_000
) -> DataFrame:
    """Return the `component` of each `node` linked to another node by the bigint edges (`a`, `b`).

    A component is identified by one of its nodes. A task holds at most about `edges_per_chunk` edges in memory,
    regardless of component size.
    """
    mapping_dfs = []
    edges_df = edges_df.select("a", "b").filter("a <> b")
    while True:
        mapping_df = pin(
            _find_representatives(edges_df, len(mapping_dfs), edges_per_chunk)
        )
        mapping_dfs.append(mapping_df)
        edges_df = pin(_contract_edges(edges_df, mapping_df))
        if edges_df.isEmpty():
            break

    components_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        final_labels_df = components_df.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        composed_df = join_dimension(mapping_df, final_labels_df, ["leader"])
        components_df = composed_df.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return components_df.withColumnRenamed("leader", "component")


def _find_representatives(
    edges_df: DataFrame, iteration: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the lowest-ranked node it is connected to within any chunk of edges.

    For a fixed iteration, `xxhash64` is injective on bigints, so ranks are unique.
    """
    ranked_df = edges_df.select(
        "a", "b", F.xxhash64(F.lit(iteration), "a"), F.xxhash64(F.lit(iteration), "b")
    )
    candidates_df = ranked_df.mapInArrow(
        _make_chunk_labeller(edges_per_chunk), "node long, leader long, rank long"
    )
    return candidates_df.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabelled_df = edges_df
    for endpoint in ("a", "b"):
        relabelled_df = join_dimension(
            relabelled_df,
            mapping_df.withColumnRenamed("node", endpoint),
            [endpoint],
            "inner",
            keyed_like=edges_df,
        )
        relabelled_df = relabelled_df.drop(endpoint).withColumnRenamed(
            "leader", endpoint
        )
    undirected_df = relabelled_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return undirected_df.filter("a <> b").distinct()


def _make_chunk_labeller(edges_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function. It is self-contained, so executors do not need this package installed."""

    def label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_rank, b_rank = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        ranks, first_indices, endpoints = np.unique(
            np.concatenate([a_rank, b_rank]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        left, right = np.split(endpoints, 2)
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            is_unmerged = parent[left] != parent[right]
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]
        return pa.record_batch(
            [nodes, nodes[parent], ranks[parent]], names=["node", "leader", "rank"]
        )

    def label_partition(batches: Batches) -> Batches:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_per_chunk:
                yield label_chunk(chunk)
                chunk, edge_count = [], 0
        if edge_count:
            yield label_chunk(chunk)

    return label_partition
