"""Near-duplicate document detection using an exact Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets are linked up front, and only one representative is processed further.
2. PartEnum signatures are shuffled in packed blocks. Only those shared by multiple documents are unpacked into rows.
3. Each document prunes as many of its most frequent signatures as it safely can. The rest map to their *anchor*, the
   minimum id with that signature. Near duplicates share hundreds of signatures but few anchors, which limits fan-out.
4. Documents that share an anchor (its *neighbourhood*) are compared exactly, and tasks return a spanning forest.

Candidate pairs are never materialised as rows, and there are no false negatives. Texts are read three times instead
of being shuffled, which is cheaper than storing their shingles.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    find_runs,
    to_list_array,
)
from adtally.llm.bloom import BloomFilter, bloom_anti_join
from adtally.llm.graph import label_components_by_min_id, explode_tiles
from adtally.llm.partenum import PartEnum
from adtally.llm.shingles import ShingleSets, build_shingle_sets, find_spanning_edges
from adtally.llm.tasks import map_texts
from adtally.operators.sizing import get_shuffle_partitions
from adtally.operators.skew import join_totals, join_dimension
from adtally.sources.scratch import pin

_SUMMARY_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, spare_even int, spare_odd int"
)
_SHINGLES_PER_SLOT = 2**19
# Minimum weight of a document in shingles, which bounds a block's document count as well as its size in bytes.
_MIN_WEIGHT = 256
# A signature is shuffled as its slot and a 32-bit tag. Hash collisions only add candidates. The tag's two lowest
# bits flag whether the signature is already known to be shared, and which of a document's two bands it belongs to.
_KNOWN_SHARED, _ODD_BAND = 1, 2


@dataclass(frozen=True)
class JaccardJoin:
    words: int = 5
    scheme: PartEnum = PartEnum()
    # Approximate number of shingles per block of documents. A task compares at most two blocks.
    block_shingles: int = 2**19


def find_near_duplicate_groups(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in its connected component) for each row.

    Null texts and texts without words have no shingles and never match. Rows with a null id never match either.
    Rows with the same id, including duplicate rows, belong to the same component. Other columns are ignored, and
    empty input returns no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    summaries = pin(map_texts(docs, partial(_summarise_batch, join), _SUMMARY_SCHEMA))
    eligible = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("holders")
    )
    doc_stats = join_dimension(
        eligible, pin(digest_groups.filter("holders > 1").drop("holders")), ["digest"]
    )
    doc_stats = pin(
        doc_stats.withColumn("first", F.coalesce("first", "doc_id")).drop("digest")
    )
    duplicates = pin(
        doc_stats.groupBy("doc_id")
        .agg(F.max("first").alias("first"))
        .filter("first < doc_id")
    )

    members = _build_neighbourhoods(
        _find_shared_signatures(bloom_anti_join(docs, duplicates), doc_stats, join),
        doc_stats,
        join,
    )
    candidates, _ = BloomFilter.build(members, F.col("doc_id")).split(docs, "doc_id")
    shingle_sets = pin(
        map_texts(
            candidates,
            partial(_shingle_batch, join),
            "doc_id long, shingles array<long>",
        )
    )
    components = _find_components(
        doc_stats.selectExpr("doc_id AS a", "first AS b"), members, shingle_sets, join
    )
    with_components = join_dimension(
        summaries, components.withColumnRenamed("node", "doc_id"), ["doc_id"]
    )
    return with_components.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep rows with the minimum id in their near-duplicate group or a null id, with all columns unchanged."""
    return bloom_anti_join(
        docs,
        pin(
            find_near_duplicate_groups(docs, join)
            .filter("component_id < doc_id")
            .select("doc_id")
        ),
    )


def _summarise_batch(
    join: JaccardJoin, doc_ids: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    shingle_sets = build_shingle_sets(texts, join.words)
    doc_indices, bands = join.scheme.memberships(shingle_sets.sizes)
    prune_limits = np.zeros((2, len(shingle_sets)), np.int32)
    prune_limits[bands % 2, doc_indices] = join.scheme.spare(
        shingle_sets.sizes[doc_indices], bands
    )
    columns = {
        "n_shingles": shingle_sets.sizes,
        "digest": shingle_sets.digests(),
        "spare_even": prune_limits[0],
        "spare_odd": prune_limits[1],
    }
    return pa.record_batch({"doc_id": doc_ids} | columns)


def _shingle_batch(
    join: JaccardJoin, doc_ids: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    shingle_sets = build_shingle_sets(texts, join.words)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "shingles": to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.offsets
            ),
        }
    )


def _find_shared_signatures(
    docs: DataFrame, doc_stats: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return (`doc_id`, `signature`) rows for signatures shared by more than one document."""
    total_shingles = doc_stats.agg(F.sum("n_shingles")).first()[0] or 0
    slots = max(
        math.ceil(total_shingles / _SHINGLES_PER_SLOT),
        get_shuffle_partitions(docs.sparkSession),
    )
    schema = "route long, slot long, doc_ids array<long>, tags array<int>"
    blocks = map_texts(
        docs.dropna(subset="doc_id"),
        partial(_build_signature_blocks, join, slots),
        schema,
    )
    return pin(
        blocks.groupBy("route").applyInArrow(
            _filter_duplicate_signatures, "doc_id long, signature long"
        )
    )


def _build_signature_blocks(
    join: JaccardJoin, slots: int, doc_ids: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    """Pack the signatures of a batch of documents into one row per slot and shuffle key (`route`).

    Only the first occurrence of a signature in the batch uses its slot as the shuffle key. Later occurrences are
    known to be shared and use a batch-specific key, so very frequent signatures do not cause skew.
    """
    doc_indices, bands, signatures = join.scheme.signatures(
        build_shingle_sets(texts, join.words)
    )
    order = np.argsort(signatures)
    signatures = signatures[order]
    ids = doc_ids.to_numpy()[doc_indices[order]]
    starts, counts = find_runs(signatures)
    slot_ids = ((signatures >> 32) * np.uint64(slots) >> 32).astype(np.int64)
    flags = bands[order] % 2 * _ODD_BAND + np.repeat(counts > 1, counts) * _KNOWN_SHARED
    tags = (signatures << 2).astype(np.int32) | flags.astype(np.int32)
    is_first = np.zeros(len(signatures), bool)
    is_first[starts] = True

    def pack_blocks(mask: np.ndarray, batch_key: int | None) -> pa.RecordBatch:
        run_starts, lengths = find_runs(slot_ids[mask])
        block_slots = slot_ids[mask][run_starts]
        offsets = lengths_to_offsets(lengths)
        shuffle_keys = (
            block_slots if batch_key is None else np.full_like(block_slots, batch_key)
        )
        list_columns = {
            "doc_ids": to_list_array(ids[mask], offsets),
            "tags": to_list_array(tags[mask], offsets),
        }
        return pa.record_batch(
            {"route": shuffle_keys, "slot": block_slots} | list_columns
        )

    return pa.concat_batches(
        [
            pack_blocks(is_first, None),
            pack_blocks(~is_first, -1 - doc_ids[0].as_py() % 2**62),
        ]
    )


def _filter_duplicate_signatures(blocks: pa.Table) -> pa.Table:
    (ids, lengths), (tags, _) = flatten_list_array(
        blocks["doc_ids"]
    ), flatten_list_array(blocks["tags"])
    signatures = np.repeat(blocks["slot"].to_numpy() << 32, lengths) | (
        tags & ~_KNOWN_SHARED
    ).view(np.uint32)
    order = np.argsort(signatures)
    _, counts = find_runs(signatures[order])
    shared_indices = order[
        np.repeat(counts > 1, counts) | (tags[order] & _KNOWN_SHARED > 0)
    ]
    return pa.table(
        {"doc_id": ids[shared_indices], "signature": signatures[shared_indices]}
    )


def _build_neighbourhoods(
    shared_signatures: DataFrame, doc_stats: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return `anchor`, `doc_id` and `weight` for each member, with its neighbourhood's block count as `blocks`."""
    buckets = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("anchor")
    )
    is_odd = F.col("signature").bitwiseAND(_ODD_BAND) > 0
    doc_buckets = join_dimension(
        shared_signatures, buckets, ["signature"], "inner"
    ).groupBy("doc_id", is_odd.alias("is_odd"))
    doc_buckets = doc_buckets.agg(
        F.collect_list(F.struct("holders", "signature", "anchor")).alias("buckets")
    )
    limits = doc_stats.groupBy("doc_id").agg(
        F.min("spare_even").alias("spare_even"),
        F.min("spare_odd").alias("spare_odd"),
        F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))).alias("weight"),
    )
    prefix_length = F.size("buckets") - F.when(
        F.col("is_odd"), F.col("spare_odd")
    ).otherwise(F.col("spare_even"))
    anchors = F.array_distinct(
        F.slice(F.sort_array("buckets"), 1, prefix_length).anchor
    )
    members = doc_buckets.join(limits, "doc_id").filter(prefix_length > 0)
    members = pin(
        members.select(
            F.explode(anchors).alias("anchor"), "doc_id", "weight"
        ).distinct()
    )
    num_blocks = F.ceil(F.sum("weight") / join.block_shingles)
    sizes = members.groupBy("anchor").agg(
        num_blocks.alias("blocks"), F.count("*").alias("members")
    )
    return pin(
        join_totals(members, sizes.filter("members > 1").drop("members"), ["anchor"])
    )


def _find_components(
    exact_edges: DataFrame,
    members: DataFrame,
    shingle_sets: DataFrame,
    join: JaccardJoin,
) -> DataFrame:
    """Find connected components by comparing documents within each neighbourhood, in tasks of bounded size.

    In an oversized neighbourhood, each block is first compared only with the next, which is enough to connect a large
    cluster of near duplicates. Only members outside the largest component are then compared with all blocks.
    """
    is_oversized = F.col("blocks") > 2
    block = _block_index(F.col("blocks"))
    ring_tiles = F.when(
        is_oversized, F.array(block, (block + 1) % F.col("blocks"))
    ).otherwise(F.array(F.lit(0)))
    components = label_components_by_min_id(
        exact_edges.union(
            _find_similarity_edges(
                members.withColumn("tile", F.explode(ring_tiles)), shingle_sets, join
            )
        )
    )
    if members.filter(is_oversized).isEmpty():
        return components

    oversized = members.filter(is_oversized).join(
        components, F.col("doc_id") == F.col("node"), "left"
    )
    oversized = pin(
        oversized.select(
            "anchor",
            "doc_id",
            "weight",
            F.coalesce("component_id", "doc_id").alias("component"),
        )
    )
    component_weights = oversized.groupBy("anchor", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(F.struct("weight", "component"))
    block_layouts = component_weights.groupBy("anchor").agg(
        largest.component.alias("core"),
        F.ceil(largest.weight / join.block_shingles).alias("core_blocks"),
        F.ceil((F.sum("weight") - largest.weight) / join.block_shingles).alias(
            "outer_blocks"
        ),
    )
    oversized = join_totals(
        oversized, block_layouts.filter("outer_blocks > 0"), ["anchor"]
    )
    in_core = F.col("component") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(in_core, outer_blocks + _block_index(core_blocks)).otherwise(
        _block_index(outer_blocks)
    )
    tiled = oversized.withColumn(
        "tile",
        explode_tiles(
            block, F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
        ),
    )
    return label_components_by_min_id(
        _find_similarity_edges(tiled, shingle_sets, join).union(components)
    )


def _block_index(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "anchor"), blocks)


def _find_similarity_edges(
    tiled: DataFrame, shingle_sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        hashes, sizes = flatten_list_array(tile["shingles"])
        edges = find_spanning_edges(
            ShingleSets(hashes.view(np.uint64), lengths_to_offsets(sizes)),
            join.scheme.percent,
        )
        return pa.table(
            {column: tile["doc_id"].take(edges[:, i]) for i, column in enumerate("ab")}
        )

    with_shingles = tiled.select("anchor", "tile", "doc_id").join(
        shingle_sets, "doc_id"
    )
    return pin(
        with_shingles.groupBy("anchor", "tile").applyInArrow(
            find_tile_edges, "a long, b long"
        )
    )
