"""Shared similarity join helpers: splitting oversized groups into bounded tasks and labelling connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.components import connected_components
from adtally.operators.skew import join_totals
from adtally.sources.scratch import pin


def explode_tiles(block: Column, num_blocks: Column) -> Column:
    """Explode to one tile id per pairing of `block` with the first `num_blocks` blocks, which may include itself."""

    def encode_tile_id(other_block: Column) -> Column:
        return F.shiftleft(F.least(block, other_block).cast("long"), 32) + F.greatest(
            block, other_block
        )

    return F.explode(F.transform(F.sequence(F.lit(0), num_blocks - 1), encode_tile_id))


def label_components_by_min_id(edges: DataFrame) -> DataFrame:
    """Given bigint edges (`a`, `b`), return each connected `node` with its component's minimum id as `component_id`."""
    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    return pin(
        join_totals(components, min_ids, ["component"]).select("node", "component_id")
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's lowest reachable node over task-local edges. The (node, root) pairs preserve connectivity."""
    parent = np.arange(num_nodes)
    while np.any(unmerged := parent[left] != parent[right]):
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while np.any(parent != parent[parent]):
            parent = parent[parent]
    return parent
