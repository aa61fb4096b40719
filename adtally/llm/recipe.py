"""Train/test splits and tokenizer settings shared by the jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.language import LanguageModel, fit_language_model
from adtally.llm.packing import chunk_documents, pack_chunks
from adtally.llm.tables import fold_index, read_table
from adtally.llm.tokens import tokenizer_path
from adtally.llm.toxic_terms import fit_toxicity
from adtally.llm.toxicity import ToxicityModel

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def is_language_holdout() -> Column:
    """Return a predicate for the one-fifth of documents held out to evaluate the language model."""
    return fold_index(5) == 0


def is_toxicity_holdout() -> Column:
    """Return a predicate for the one-third of documents whose labels are held out from toxicity training."""
    return fold_index(3) == 1


def train_language_model(spark: SparkSession, source_dir: str) -> LanguageModel:
    """Train the language identification model on the documents in `source_dir`, excluding the holdout fold."""
    return fit_language_model(
        read_table(spark, source_dir, "documents").filter(~is_language_holdout())
    )


def train_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train the toxicity lexicon on the labels in `source_dir`, excluding the holdout fold."""
    labels = read_table(spark, source_dir, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity(read_table(spark, source_dir, "documents"), labels)


def build_packing_index(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token IDs with a checksum to avoid shuffling tokens."""
    chunks = chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
