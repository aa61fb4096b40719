"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` holds the corpus
tables used to train models. All stages but the last filter rows and preserve the input columns, regardless of their
names. Empty input produces empty output. See each operator's docstring for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.llm.exact_dedup import drop_exact_duplicates
from adtally.llm.jaccard import drop_near_duplicates
from adtally.llm.language import drop_unidentified
from adtally.llm.recipe import (
    train_language_model,
    build_packing_index,
    train_toxicity_model,
)
from adtally.llm.tables import read_table
from adtally.llm.toxicity import drop_toxic
from adtally.sources.scratch import checkpoint_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null text or no letters."""
    return drop_unidentified(docs, train_language_model(spark, sf_dir))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace differences, keeping the longest and breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Texts without words are never treated as duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 1,024-token sequences. Null text yields only an end-of-text token."""
    return build_packing_index(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_civil),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_result(stage, spark, docs, sf_dir)
    return docs
