"""Train a toxicity model from labelled documents.

Candidate terms are words and stems that are far more frequent in toxic documents than in clean ones. They are
selected greedily in order of significance, based on whether they cover toxic documents that earlier terms do not.
This excludes words that merely co-occur with toxic terms. Clean documents are then used to find false positive
matches, and a logistic regression calibrates the score against evidence and text length.
"""

import heapq
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adtally.llm.arrays import concat_ranges
from adtally.llm.lexicon import NO_MATCH, STEM_MARK, LexiconMatcher
from adtally.llm.tables import text_or_empty
from adtally.llm.tasks import map_slices
from adtally.llm.toxicity import (
    MISSPELLING_WEIGHT,
    Calibration,
    Term,
    ToxicityModel,
    normalise_words,
    predict_toxicity,
)
from adtally.llm.words import split_words
from adtally.sources.scratch import pin, short_lived_pins

_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_TERM_LENGTH = 40
# Minimum ratio of a candidate's relative document frequency in the toxic class to that in the clean class.
_MIN_LIFT = 5
_MAX_ODDS = 20
# A toxic document counts as covered once it has this many hits.
_MIN_HITS_FOR_COVERAGE = 2
# The ridge penalty shrinks the calibration towards its default; its strength is an equivalent number of documents.
_RIDGE, _NEWTON_STEPS = 0.5, 50
_BAG_OF_WORDS_SCHEMA = pa.schema(
    {
        "toxic": pa.bool_(),
        "family": pa.string(),
        "terms": pa.list_(pa.string()),
        "counts": pa.list_(pa.int32()),
    }
)


@short_lived_pins()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 3000,
    max_terms: int = 2000,
    max_innocent: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Samples up to `docs_per_class` labels per class by id hash. `max_terms` and `max_innocent` cap the sizes of the
    lexicon and allowlist. Null labels are ignored, conflicting labels resolve to toxic, and duplicate texts count
    once in term statistics. If either class has no examples, the model has no terms.
    """
    sample = pin(_sample_per_class(docs, labels, docs_per_class))
    bags = map_slices(
        sample, _build_bags_of_words, from_arrow_schema(_BAG_OF_WORDS_SCHEMA)
    )
    bags = pin(
        bags.groupBy("toxic", "family").agg(
            F.max(F.struct("terms", "counts")).alias("bag")
        )
    )
    class_counts = dict(bags.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel([])
    doc_freqs = bags.select("toxic", F.explode("bag.terms").alias("term")).groupBy(
        "term"
    )
    doc_freqs = pin(
        doc_freqs.agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
    )

    odds = _select_terms(
        _rank_candidate_terms(
            bags, doc_freqs, class_counts[True], class_counts[False], max_terms
        )
    )
    false_positives = _find_false_positive_words(doc_freqs, list(odds), max_innocent)
    false_positive_counts = Counter(false_positives.values())
    terms = [
        Term(
            term,
            value,
            value
            * MISSPELLING_WEIGHT
            / (1 + value * false_positive_counts[term_index]),
        )
        for term_index, (term, value) in enumerate(odds.items())
    ]
    model = ToxicityModel(terms, frozenset(false_positives))
    predictions = sample.select(
        "toxic", predict_toxicity(docs.sparkSession, model).alias("verdict")
    )
    examples = predictions.select(
        "verdict.evidence", "verdict.n_words", "toxic"
    ).toArrow()
    return replace(
        model,
        calibration=_fit_calibration(
            *(column.to_numpy() for column in examples.columns)
        ),
    )


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, docs_per_class: int
) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg((F.max("toxic") == 1).alias("toxic"))
    classes = valid_labels.where("NOT toxic"), valid_labels.where("toxic")
    clean, toxic = (
        ids.orderBy(F.xxhash64("doc_id")).limit(docs_per_class) for ids in classes
    )
    sampled = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    repartitioned = sampled.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return (
        repartitioned.groupBy("doc_id", "toxic")
        .agg(F.max(text_or_empty()).alias("text"))
        .drop("doc_id")
    )


def _build_bags_of_words(toxic: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Count the words and stems in each text. `family` is a near-duplicate key built from the text's longest words."""
    tokens = split_words(texts)
    words = normalise_words(tokens.distinct())
    vocabulary = words.distinct()
    lengths = np.diff(words.offsets)
    rows = []
    for is_toxic, codes in zip(
        toxic.to_pylist(), np.split(tokens.codes, tokens.offsets[1:-1])
    ):
        doc_words = [
            vocabulary[code]
            for code in words.codes[
                concat_ranges(words.offsets[codes], lengths[codes])
            ].tolist()
        ]
        bag = Counter(word for word in doc_words if len(word) <= _MAX_TERM_LENGTH)
        dedup_key = " ".join(heapq.nlargest(4, sorted(bag), key=len))
        bag.update(
            [
                word[:length] + STEM_MARK
                for length in _STEM_LENGTHS
                for word in bag
                if len(word) > length
            ]
        )
        rows.append(
            {
                "toxic": is_toxic,
                "family": dedup_key,
                "terms": list(bag),
                "counts": list(bag.values()),
            }
        )
    return pa.RecordBatch.from_pylist(rows, _BAG_OF_WORDS_SCHEMA)


def _rank_candidate_terms(
    bags: DataFrame, doc_freqs: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> list[dict]:
    """Return candidate terms by descending significance, each with its counts per toxic document in `uses`."""
    total = n_toxic + n_clean
    doc_freq = F.col("in_toxic") + F.col("in_clean")

    def log_likelihood_ratio(count: Column, class_size: int) -> Column:
        return F.when(
            count > 0, count * F.log(count / doc_freq * total / class_size)
        ).otherwise(0.0)

    significance = log_likelihood_ratio(
        F.col("in_toxic"), n_toxic
    ) + log_likelihood_ratio(F.col("in_clean"), n_clean)
    candidates = doc_freqs.where(
        F.col("in_toxic") * n_clean >= _MIN_LIFT * F.col("in_clean") * n_toxic
    )
    candidates = candidates.withColumn(
        "significance", significance / math.log(total)
    ).where("significance >= 1")
    # Break ties in favour of the most specific term: words before stems, and longer stems before shorter ones.
    order = [
        F.desc("significance"),
        F.col("term").endswith(STEM_MARK),
        F.length("term").desc(),
        "term",
    ]
    term_counts = F.inline(F.arrays_zip("bag.terms", "bag.counts")).alias(
        "term", "count"
    )
    postings = bags.where("toxic").select("family", term_counts)
    postings = postings.join(
        F.broadcast(candidates.orderBy(*order).limit(limit)), "term"
    ).groupBy(*candidates.columns)
    postings = postings.agg(
        F.collect_list(F.struct(F.xxhash64("family").alias("doc"), "count")).alias(
            "uses"
        )
    )
    return postings.orderBy(*order).limit(limit).toArrow().to_pylist()


def _select_terms(candidates: list[dict]) -> dict[str, float]:
    """Greedily select terms and return their odds, with add-one smoothing on the clean document count.

    A term with more than twice the minimum significance is unlikely to be noise, so it need not add coverage.
    """
    hits, odds = Counter(), {}
    for candidate in candidates:
        counts_by_doc = {
            posting["doc"]: posting["count"] for posting in candidate["uses"]
        }
        overlaps = any(
            _stem_matches(candidate["term"], term)
            or _stem_matches(term, candidate["term"])
            for term in odds
        )
        is_needed = (
            candidate["significance"] > 2
            or sum(hits[doc] < _MIN_HITS_FOR_COVERAGE for doc in counts_by_doc) > 1
        )
        if is_needed and not overlaps:
            odds[candidate["term"]] = min(
                _MAX_ODDS, candidate["in_toxic"] / (candidate["in_clean"] + 1)
            )
            hits.update(counts_by_doc)
    return odds


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith(STEM_MARK) and term.startswith(stem.removesuffix(STEM_MARK))


def _find_false_positive_words(
    doc_freqs: DataFrame, terms: list[str], limit: int
) -> dict[str, int]:
    """Find words that match a term but occur mostly in clean documents, and map each to that term's index."""
    matcher = LexiconMatcher(terms)

    def match_words(counts: pa.Array, words: pa.Array) -> pa.RecordBatch:
        term_indices, _ = matcher.match(words.to_pylist())
        return pa.record_batch(
            {"word": words, "number": term_indices, "in_clean": counts}
        ).filter(term_indices != NO_MATCH)

    clean_words = (
        doc_freqs.where("in_clean > in_toxic")
        .where(~F.col("term").endswith(STEM_MARK))
        .select("in_clean", "term")
    )
    matches = map_slices(
        clean_words, match_words, "word string, number long, in_clean long"
    )
    return {
        word: term_index
        for word, term_index, _ in matches.orderBy(F.desc("in_clean"), "word").take(
            limit
        )
    }


def _fit_calibration(
    evidence: np.ndarray, n_words: np.ndarray, toxic: np.ndarray
) -> Calibration:
    """Fit a ridge logistic regression on the texts with nonzero evidence, using damped Newton steps."""
    indices = np.lexsort((toxic, n_words, evidence))[np.count_nonzero(evidence == 0) :]
    evidence = evidence[indices]
    n_words = n_words[indices]
    toxic = toxic[indices]
    features = Calibration.features(evidence, n_words)
    prior_weights = np.array(Calibration())
    weights = prior_weights
    for _ in range(_NEWTON_STEPS):
        probabilities = Calibration(*weights).chances(evidence, n_words)
        gradient = features.T @ (toxic - probabilities) - _RIDGE * (
            weights - prior_weights
        )
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1.0, 2 * np.linalg.norm(step))
    return Calibration(*weights.tolist())
