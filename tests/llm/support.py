"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "12345 !!! ...",
    "It's  they'RE\n\nwe'll \t x",
    "ΟΔΟΣ İstanbul Straße cafe\u0301 \u0301x",
    "日本語のテキスト\u3000 全角\u00a0 \u2003 x\u0085 y",
    "😀👩\u200d👩\u200d👧 \x00\x1c\ufeff",
    "a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> </w>",
    "a" * 5001,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row hash bytes slot bucket page bitmap cell digest rank length count verdict score key first node component_id "
    "kept keep_id text_sha256 n_shingles ticket lot ids payload position content"
).split()


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def create_df(spark, schema: str, rows, num_partitions: int = 3):
    parsed_schema = spark.createDataFrame([], schema).schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(
        pa.table(columns) if rows else [], parsed_schema
    ).repartition(num_partitions)


def create_documents_df(spark, texts, num_partitions: int = 3):
    """Create a documents DataFrame from `(doc_id, text)` tuples or plain texts, which get zero-based IDs."""
    rows = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    return create_df(spark, "doc_id long, text string", rows, num_partitions)


def with_conflicting_columns(df):
    names = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"] if name not in df.columns
    ]
    return df.select("*", *[F.lit(name).alias(name) for name in names])


def inject_task_failures(df):
    """Return the same rows, but make each task fail on its first attempt after emitting all of its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(fail_once, df.schema)


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find(a), find(b)))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}
