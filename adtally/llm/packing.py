"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Spark chunks the documents and computes a length histogram. `pack_plan` turns the histogram into layouts, and each
chunk is assigned a position from its rank among chunks of the same length. Packing is therefore global, but only
the histogram and the layouts, both bounded by the capacity, pass through the driver.
"""

from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from adtally.llm.arrays import get_binary_buffers, parent_row_indices, concat_ranges
from adtally.llm.pack_plan import MAX_CAPACITY, Layout, plan_layouts
from adtally.llm.tasks import map_texts
from adtally.llm.tokens import ID_TYPE, PreTokenizer, CachedWordEncoder
from adtally.sources.scratch import pin

SEQUENCE_TOKENS = 1024


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks of at most `capacity` tokens.

    Returns `doc_id`, the zero-based chunk index `piece`, its `start` in the document, `length` and binary `ids`.
    The first chunk holds the remainder, so all later chunks are full. Null or empty text yields only `eos_id`.
    Duplicate rows and rows with a null ID are processed like any other, and extra columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenize = partial(_tokenize_to_ids, Tokenizer.from_str(tokenizer_json).model)
    encoder = docs.sparkSession.sparkContext.broadcast(
        CachedWordEncoder(PreTokenizer(tokenizer_json), tokenize)
    )

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        data, byte_offsets = get_binary_buffers(encoder.value.encode(texts))
        offsets = byte_offsets // ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), offsets[1:], eos_id)
        sizes = np.diff(offsets) + 1
        counts = -(-sizes // capacity)
        doc_index = parent_row_indices(counts)
        chunk_index = concat_ranges(np.zeros_like(counts), counts)
        stop = (sizes - (counts - 1) * capacity)[doc_index] + chunk_index * capacity
        length = np.minimum(stop, capacity)
        chunks = pa.array(
            [chunk.tobytes() for chunk in np.split(ids, np.cumsum(length)[:-1])],
            pa.binary(),
        )
        position_columns = {
            "piece": chunk_index.astype(np.int32),
            "start": stop - length,
            "length": length,
        }
        return pa.record_batch(
            {"doc_id": doc_ids.take(doc_index), **position_columns, "ids": chunks}
        )

    return map_texts(
        docs, chunk_batch, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset`, both contiguous from 0.

    Existing columns with these two names are replaced. Others pass through, so drop `ids` if only the placement is
    needed. Equal-length chunks are assigned in an order derived from a hash of `doc_id` and `piece`, so the result
    is independent of partitioning. Duplicate rows each get their own position, and empty input gives empty output.
    Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be from 1 to {MAX_CAPACITY}")
    input_df = chunks.drop("sequence_id", "offset")
    chunk_hash = F.xxhash64("doc_id", "piece").alias("ticket")
    pinned_df = pin(
        input_df.select(
            F.struct("*").alias("row"), F.col("length").cast("long"), chunk_hash
        )
    )
    histogram = _compute_length_histogram(pinned_df, capacity)
    placements = _build_placements(chunks.sparkSession, plan_layouts(histogram))
    relative_rank = F.col("rank") - F.col("first_rank")
    assigned_df = _rank_within_length(pinned_df, histogram).join(
        F.broadcast(placements), "length"
    )
    assigned_df = assigned_df.filter(
        relative_rank.between(0, F.col("each") * F.col("repeats") - 1)
    )
    return assigned_df.select(
        "row.*",
        (F.col("first_sequence") + F.expr("(rank - first_rank) div each")).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + relative_rank % F.col("each") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunk `ids` for each sequence, along with the chunk `lengths` that define attention boundaries."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _tokenize_to_ids(model: Model, piece: str) -> list[int]:
    return [token.id for token in model.tokenize(piece)]


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in chunks.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have a length outside 1 to {capacity}")
    return histogram


def _rank_within_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add each chunk's zero-based `rank` among chunks of the same length.

    To limit skew, the `n` chunks of each length are salted into about `sqrt(n)` buckets. One window ranks within a
    bucket and another sums the preceding bucket counts, so no window partition exceeds roughly `sqrt(n)` rows.
    """
    salt_counts_csv = ",".join(map(str, np.ceil(np.sqrt(histogram)).astype(np.int64)))
    num_salts = F.split(F.lit(salt_counts_csv), ",").cast("array<long>")[
        F.col("length").cast("int")
    ]
    salted_df = chunks.withColumn("lot", F.pmod("ticket", num_salts))
    running_window = (
        Window.partitionBy("length")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    buckets = salted_df.groupBy("length", "lot").count()
    buckets = buckets.select(
        "length",
        "lot",
        (F.sum("count").over(running_window) - F.col("count")).alias("before"),
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lot").orderBy("ticket")) - 1
    )
    ranked_df = salted_df.withColumn("within", rank_in_bucket).join(
        buckets, ["length", "lot"]
    )
    return ranked_df.withColumn("rank", F.col("before") + F.col("within"))


def _build_placements(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table from rank ranges to sequence positions, with one row per length in each layout."""
    columns = (
        "length",
        "each",
        "repeats",
        "first_rank",
        "first_sequence",
        "first_offset",
    )
    rows, next_rank, sequence_id = [], Counter(), 0
    for contents, repeats in layouts:
        offset = 0
        for length, per_sequence in contents:
            rows.append(
                (length, per_sequence, repeats, next_rank[length], sequence_id, offset)
            )
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
