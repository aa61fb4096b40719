"""Jobs that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.bpe import encode_documents, load_codec
from adtally.llm.chat import format_chats
from adtally.llm.embedding_dedup import find_near_duplicate_vectors
from adtally.llm.exact_dedup import duplicate_groups
from adtally.llm.jaccard import find_near_duplicate_groups
from adtally.llm.language import identify_languages
from adtally.llm.recipe import (
    WORD_TOKENIZER,
    is_language_holdout,
    is_toxicity_holdout,
    train_language_model,
    build_packing_index,
    train_toxicity_model,
)
from adtally.llm.sharding import assign_shards, build_directory
from adtally.llm.tables import read_table
from adtally.llm.tokens import tokenizer_path
from adtally.llm.toxicity import THRESHOLD, score_toxicity
from adtally.llm.warc import read_warc, write_warc
from adtally.sources.scratch import resolve_output_dir, pin


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    output_dir = resolve_output_dir(spark, output)
    write_warc(read_table(spark, source, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's match count and near-duplicate group, using cosine similarity >= 0.98 within a label."""
    return find_near_duplicate_vectors(read_table(spark, source, "embeddings"))


def token_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count with digests of the ids and the decoded text."""
    codec = load_codec(tokenizer_path(WORD_TOKENIZER, tokenizers))
    encoded = encode_documents(
        read_table(spark, source, "documents"), codec, with_decoded=True
    )
    digests = [
        F.sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's predicted language and whether it was `held_out` of training."""
    predictions = identify_languages(
        read_table(spark, source, "documents"), train_language_model(spark, source)
    )
    return predictions.select(
        "doc_id", is_language_holdout().alias("held_out"), *predictions.columns[1:]
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, source, "documents"))


def exact_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with the id kept for its group of exact duplicates, ignoring whitespace."""
    return duplicate_groups(read_table(spark, source, "documents"))


def packed_documents(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 1,024 tokens."""
    return build_packing_index(read_table(spark, source, "documents"), tokenizers)


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, its `predicted` label and whether it was `held_out` of training."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), train_toxicity_model(spark, source)
    )
    held_out = is_toxicity_holdout()
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    detail_columns = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *detail_columns,
    )


def chat_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans as JSON, excluding snapshots of longer conversations."""
    transcripts = format_chats(read_table(spark, source, "conversations"))
    return transcripts.withColumn("assistant_spans", F.to_json("assistant_spans"))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's size and shard assignment, with at most 16 MiB of text per shard."""
    docs = read_table(spark, source, "documents")
    doc_sizes = pin(docs.select("doc_id", F.octet_length("text").alias("n_bytes")))
    return assign_shards(doc_sizes, build_directory(doc_sizes, size=F.col("n_bytes")))
