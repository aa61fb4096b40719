"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary of its top words by document frequency. A text is
normalised to lowercase words and compressed with each dictionary, and the smallest output determines the language.
A near tie with the runner-up is rejected: the text is mixed-language, too short or in a script unseen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.errors import JobError
from adtally.llm.arrays import parent_row_indices, to_list_array
from adtally.llm.tables import text_or_empty
from adtally.llm.tasks import apply_text_udf
from adtally.llm.words import split_words

UNDETERMINED = "und"
MIN_MARGIN = 0.01
MAX_LANGUAGES = 512

_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"
_NON_LETTER_PATTERN = regex.compile(r"[^\p{L}\p{M}\n]+|(?<![\p{L}\p{M}])\p{M}+")
# The fastest level that searches more than one match candidate. Lower levels lose several points of accuracy.
_COMPRESSION_LEVEL = 5
# Compress in windows; otherwise back-references within a long text would outweigh matches in the dictionary.
_WINDOW_BYTES = 4096
# zstandard stores a block uncompressed if the gain is too small, so without padding all languages tie on short texts.
_PADDING = bytes(64)


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries by language, ordered from the most to the least common language."""

    dictionaries: dict[str, bytes]


def fit_language_model(
    labelled: DataFrame, docs_per_language: int = 1000, dictionary_bytes: int = 2**15
) -> LanguageModel:
    """Fit a model on rows of `doc_id`, `text` and `lang`. Rows with no language or no letters contribute no words.

    Up to `docs_per_language` documents per language are sampled by a hash of their id. Model size is bounded by
    `MAX_LANGUAGES` dictionaries of `dictionary_bytes` each.
    """
    labelled = labelled.select("doc_id", "lang", "text").dropna(subset=["lang", "text"])
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(counts) > MAX_LANGUAGES:
        raise JobError(f"the labels name more than {MAX_LANGUAGES} languages")
    # Downsample to about twice the sample size first, so the window does not have to sort all rows of a language.
    sample_key = F.pmod(
        F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text")), F.col("count")
    )
    counts_df = labelled.sparkSession.createDataFrame(counts)
    keyed = labelled.join(F.broadcast(counts_df), "lang").withColumn(
        "ticket", sample_key
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("ticket", "doc_id", "text")
    )
    sample = keyed.filter(F.col("ticket") < 2 * docs_per_language).withColumn(
        "place", row_number
    )
    sample = sample.filter(F.col("place") <= docs_per_language)

    words = F.array_distinct(
        F.regexp_extract_all(
            F.lower(text_or_empty()), F.lit(r"\p{L}[\p{L}\p{M}]{0,63}"), 0
        )
    )
    doc_frequencies = (
        sample.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word")
    )
    cumulative_bytes = F.sum(F.octet_length("word") + 1).over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    top_words = doc_frequencies.withColumn("filled", cumulative_bytes).filter(
        F.col("filled") <= dictionary_bytes
    )
    # Put the most frequent words last, where back-references to them are shortest.
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("filled", "word")), asc=False).word, " "
    )
    content_by_lang = dict(top_words.groupBy("lang").agg(content).collect())
    languages = [lang for lang in counts["lang"].to_pylist() if lang in content_by_lang]
    return LanguageModel(
        {lang: f" {content_by_lang[lang]} ".encode() for lang in languages}
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> Column:
    """Return a struct column of `lang_pred`, `score`, `margin` and `rejected`, computed from the full `text` only.

    `margin` is the best language's relative size reduction over the runner-up, or 1 for a single-language model.
    A prediction is `rejected` if its margin is below `min_margin`, and `score` is `margin / (margin + min_margin)`.
    Ties go to the more common language. If the text is null or has no letters, or the model has no languages, the
    prediction is `und` with a score of 0 and is rejected.
    """
    if min_margin <= 0:
        raise ValueError("min_margin must be positive")
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        languages = np.array([*broadcast_model.value.dictionaries, UNDETERMINED])
        dictionaries = broadcast_model.value.dictionaries
        best_index = np.full(len(texts), len(dictionaries))
        margin = np.zeros(len(texts))
        compressors = [
            _build_compressor(dictionary) for dictionary in dictionaries.values()
        ]
        for row, normalised_text in enumerate(_normalise_texts(texts)):
            if normalised_text and dictionaries:
                windows = list(_split_windows(normalised_text))
                sizes = [
                    sum(len(compressor.compress(window)) for window in windows)
                    for compressor in compressors
                ]
                best_index[row] = sizes.index(min(sizes))
                best_size = sizes.pop(best_index[row])
                margin[row] = 1 - best_size / min(sizes, default=np.inf)
        score = margin / (margin + min_margin)
        return {
            "lang_pred": languages[best_index],
            "score": score,
            "margin": margin,
            "rejected": margin < min_margin,
        }

    return apply_text_udf(spark, predict_batch, _PREDICTION_SCHEMA)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for each row, including duplicates, without a shuffle."""
    prediction = predict_language(docs.sparkSession, model, min_margin)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows whose language prediction is rejected, leaving all columns unchanged."""
    return docs.filter(~predict_language(docs.sparkSession, model, min_margin).rejected)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, source_size=_WINDOW_BYTES, dict_size=len(content)
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Normalise each text to lowercase runs of letters separated by spaces."""
    words = split_words(texts)
    if not len(words.codes):
        return [b""] * len(texts)
    cleaned = pc.ascii_trim_whitespace(
        _NON_LETTER_PATTERN.sub(" ", "\n".join(words.distinct()).lower()).split("\n")
    )
    has_letters = pc.binary_length(cleaned).to_numpy()[words.codes] > 0
    offsets = np.searchsorted(
        parent_row_indices(np.diff(words.offsets))[has_letters],
        np.arange(len(texts) + 1),
    )
    return (
        pc.binary_join(
            to_list_array(cleaned.take(words.codes[has_letters]), offsets), " "
        )
        .cast(pa.binary())
        .to_pylist()
    )


def _split_windows(text: bytes) -> Iterator[bytes]:
    padded = b" " + text + b" "
    return (
        padded[start : start + _WINDOW_BYTES] + _PADDING
        for start in range(0, len(padded), _WINDOW_BYTES)
    )
