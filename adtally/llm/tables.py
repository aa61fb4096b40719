"""Corpus table schemas and fold assignment for train/test splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a full corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def fold_index(num_folds: int) -> Column:
    """Return the document's zero-based fold. It depends only on `doc_id`, so it is stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def text_or_empty(column: str = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))
