"""Near-duplicate detection for embeddings. See `projections` for how candidate pairs are generated.

Identical vectors are deduplicated before comparison and weighted by their row count. A cell (hash bucket) that is
too large for one task, such as one with many near duplicates, is split into blocks, and each pair of blocks (a tile)
is compared separately. Tasks return an edge count and one edge per vector instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from adtally.llm.arrays import flatten_list_array, to_list_array
from adtally.llm.graph import (
    find_local_roots,
    label_components_by_min_id,
    explode_tiles,
)
from adtally.llm.projections import CollisionCounting
from adtally.llm.tasks import ship_package
from adtally.operators.skew import join_dimension
from adtally.sources.scratch import pin

_GROUP_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_GROUP_KEYS, "way", "cell"]
_TILE_RESULT_SCHEMA = "key string, links long, a long, b long"


def find_near_duplicate_vectors(
    vectors: DataFrame, method: CollisionCounting = CollisionCounting()
) -> DataFrame:
    """Group vectors by cosine similarity within each `label`, and mark one per connected component as kept.

    For each input row (`vec_id`, `embedding`, `label`), return `vec_id`, `n_links` (the number of other rows it
    matches directly), `component_id` (the minimum id in its component) and `kept`. Every match meets the threshold.

    A row is kept with no matches if its id or label is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different lengths never match. Duplicate rows match each other, and rows
    with the same id belong to the same component. Other columns are ignored, and empty input returns no rows.
    """
    ship_package(vectors.sparkSession)
    keyed = _add_vector_key(vectors)
    row_keys = pin(keyed.drop("embedding"))
    group_sizes = pin(
        row_keys.groupBy(*_GROUP_KEYS).agg(F.count_distinct("key").alias("group_size"))
    )
    distinct = keyed.dropna(subset="key").groupBy("key", *_GROUP_KEYS, "embedding")
    distinct = join_dimension(
        distinct.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        group_sizes,
        _GROUP_KEYS,
    )
    schema = StructType([*distinct.schema]).add("cells", ArrayType(LongType()))
    bucketed = pin(distinct.mapInArrow(partial(_assign_cells, method), schema))

    tiles = _assign_tiles(bucketed, block_vectors=method.cell_vectors * 3 // 2).groupBy(
        *_CELL_KEYS, "tile"
    )
    tile_results = pin(
        tiles.applyInArrow(
            lambda tile: _find_tile_edges(method, tile), _TILE_RESULT_SCHEMA
        )
    )
    edge_counts = bucketed.join(
        tile_results.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
    )
    edge_counts = edge_counts.select(
        "key",
        F.col("vec_id").alias("first"),
        F.expr("nvl(links, 0) + copies - 1 AS n_links"),
    )
    with_counts = pin(
        join_dimension(row_keys.select("vec_id", "key"), edge_counts, ["key"]).drop(
            "key"
        )
    )

    components = label_components_by_min_id(
        tile_results.select("a", "b").union(with_counts.select("vec_id", "first"))
    )
    with_components = join_dimension(
        with_counts, components.withColumnRenamed("node", "vec_id"), ["vec_id"]
    )
    component_id = F.coalesce("component_id", "vec_id")
    return with_components.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _add_vector_key(vectors: DataFrame) -> DataFrame:
    """Add `key`, a 128-bit hash of the label and vector. It is null for rows that are not valid for matching."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hash_parts = [
        F.hex(F.xxhash64(F.lit(salt), "label", F.size("embedding"), "embedding"))
        for salt in range(2)
    ]
    return vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        F.size("embedding").alias("dimensions"),
        F.when(is_valid, F.concat_ws(":", *hash_parts)).alias("key"),
        "embedding",
    )


def _assign_cells(
    method: CollisionCounting, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_sizes, size_indices = np.unique(batch["group_size"], return_inverse=True)
        cuts = np.array([method.cuts(size) for size in group_sizes])[size_indices]
        shapes = np.column_stack([batch["dimensions"], cuts])
        for shape in np.unique(shapes, axis=0):
            sub_batch = batch.filter((shapes == shape).all(axis=1))
            cells = method.cells(_to_matrix(sub_batch["embedding"]), *shape[1:])
            yield sub_batch.append_column(
                "cells",
                to_list_array(
                    cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
                ),
            )


def _assign_tiles(bucketed: DataFrame, block_vectors: int) -> DataFrame:
    """Return one row per vector and tile, with its `block` and its cells in `earlier` hash tables (lower `way`)."""
    exploded = bucketed.select("*", F.posexplode("cells").alias("way", "cell"))
    oversized_cells = (
        exploded.groupBy(*_CELL_KEYS)
        .agg(F.ceil(F.count("*") / block_vectors).alias("blocks"))
        .filter("blocks > 1")
    )
    with_blocks = join_dimension(exploded, pin(oversized_cells), _CELL_KEYS).fillna(
        1, "blocks"
    )
    with_blocks = with_blocks.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks"))
    )
    return with_blocks.select(
        *_CELL_KEYS,
        explode_tiles(F.col("block"), F.col("blocks")).alias("tile"),
        F.slice("cells", 1, F.col("way")).alias("earlier"),
        *("block", "key", "vec_id", "copies", "embedding"),
    )


def _find_tile_edges(method: CollisionCounting, tile: pa.Table) -> pa.Table:
    """Return each matched vector's edge count in this tile and one edge (`a`, `b`) to its local component root.

    To avoid double counting, a pair is counted only in its first shared cell, and only in the tile of its two blocks.
    """
    vectors = _to_matrix(tile["embedding"])
    blocks = tile["block"].to_numpy()
    left, right = method.candidates(vectors)
    low_block, high_block = divmod(tile["tile"][0].as_py(), 2**32)
    in_tile = blocks[left] + blocks[right] == low_block + high_block
    for cells in _to_matrix(tile["earlier"]).T:
        in_tile &= cells[left] != cells[right]
    left, right = left[in_tile], right[in_tile]
    is_match = method.verify(vectors, left, right)
    left, right = left[is_match], right[is_match]

    ids = tile["vec_id"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    edge_counts = np.zeros(len(tile), np.int64)
    np.add.at(edge_counts, left, row_counts[right])
    np.add.at(edge_counts, right, row_counts[left])
    columns = {
        "key": tile["key"],
        "links": edge_counts,
        "a": ids,
        "b": ids[find_local_roots(len(tile), left, right)],
    }
    return pa.table(columns).filter(edge_counts > 0)


def _to_matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    values, lengths = flatten_list_array(column)
    return values.reshape(len(lengths), lengths[0])
