"""Score text toxicity using exact and fuzzy lexicon matches, weighted by context.

Each hit is weighted using a window of surrounding words. A term inside quotation marks, or near a cue such as
"called" or "slur", is treated as a mention and down-weighted; one near "you" targets someone and is up-weighted.
A text's evidence is the sum of its hits' odds, and its score is a logistic function of evidence and text length.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from adtally.llm.arrays import parent_row_indices
from adtally.llm.lexicon import NO_MATCH, STEM_MARK, LexiconMatcher
from adtally.llm.tasks import apply_text_udf
from adtally.llm.words import EncodedWords, split_words

THRESHOLD = 0.7
# Number of context words on each side of a hit.
CONTEXT_WINDOW = 8
# Weight of a misspelling relative to an exact match, for terms with no known false positives.
MISSPELLING_WEIGHT = 0.5
# Cap on the occurrences of a word counted per text, so that repeating one word cannot dominate the score.
_MAX_OCCURRENCES_PER_WORD = 3

# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTED_SPEECH_CUES = frozenset(
    "said says called calling quote quoted quoting word words term slur insult "
    "sagte nannte zitat wort begriff beleidigung dit traité citation mot terme insulte "
    "dijo llamó palabra término insulto".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your yours yourself du dich dir dein deine tu toi vous tú eres usted ustedes".split()
)
# Multipliers applied to a hit's odds for each context signal.
_QUOTED, _REPORTED, _ADDRESSED = 0.04, 0.25, 4.0

_OPENING_QUOTE_PATTERN = regex.compile(r"""^[(\[]*["'“‘„«]""")
_CLOSING_QUOTE_PATTERN = regex.compile(r"""["'”’“»][.,;:!?)\]]*$""")
# Matches everything except letters, digits and a masking character between two of them, as in "f*ol".
_WORD_SEPARATOR_PATTERN = regex.compile(
    r"[^\p{L}\p{M}\p{N}\n](?<![\p{L}\p{N}][*@$](?=[\p{L}\p{N}]))"
)
_INVISIBLE_CHAR_PATTERN = regex.compile(r"\p{Cf}")


class Term(NamedTuple):
    """A lexicon entry: a word, or a stem ending in `*`, with the toxicity odds for exact and misspelt matches."""

    text: str
    odds: float
    misspelt_odds: float


class Calibration(NamedTuple):
    """Logistic regression coefficients for log evidence and log length. By default, the odds equal the evidence."""

    intercept: float = 0.0
    per_evidence: float = 1.0
    per_length: float = 0.0

    @staticmethod
    def features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(evidence)), np.log(evidence), np.log1p(n_words / 100)]
        )

    def chances(self, evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(self.features(evidence, n_words) @ self / 2)) / 2


class _Hit(NamedTuple):
    word: str
    odds: float
    is_misspelt: bool


@dataclass(frozen=True)
class ToxicityModel:
    terms: Sequence[Term]
    # Allowlist of benign words that start with a stem or fall within a term's edit distance.
    innocent: frozenset[str] = frozenset()
    calibration: Calibration = Calibration()

    @classmethod
    def of_terms(
        cls, term_scores: Mapping[str, float], innocent: Sequence[str] = ()
    ) -> "ToxicityModel":
        """Build a model from curated words and stems, each mapped to the score of one hit in a neutral context."""
        if not all(
            0 < score < 1 and term.removesuffix(STEM_MARK)
            for term, score in term_scores.items()
        ):
            raise ValueError(
                "terms must not be empty, and their scores must lie between 0 and 1"
            )
        odds = {
            _normalise_text(term): score / (1 - score)
            for term, score in term_scores.items()
        }
        terms = [
            Term(term, value, value * MISSPELLING_WEIGHT)
            for term, value in odds.items()
        ]
        return cls(terms, frozenset(map(_normalise_text, innocent)))

    @cached_property
    def matcher(self) -> LexiconMatcher:
        return LexiconMatcher([term.text for term in self.terms])

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the fields of the `predict_toxicity` struct for a batch of texts."""
        tokens = split_words(texts)
        counts = {
            name: np.zeros(len(texts), np.int64)
            for name in ("n_hits", "n_misspelt", "n_quoted")
        }
        weighted_odds = defaultdict(list)
        for row, hit, factor, is_quoted in self._hits_in_context(tokens):
            weighted_odds[row, hit.word].append(hit.odds * factor)
            counts["n_hits"][row] += 1
            counts["n_misspelt"][row] += hit.is_misspelt
            counts["n_quoted"][row] += is_quoted
        evidence = np.zeros(len(texts))
        score = np.zeros(len(texts))
        n_words = np.diff(tokens.offsets)
        for (row, _), odds in weighted_odds.items():
            evidence[row] += sum(sorted(odds)[-_MAX_OCCURRENCES_PER_WORD:])
        score[evidence > 0] = self.calibration.chances(
            evidence[evidence > 0], n_words[evidence > 0]
        )
        return {"score": score, "evidence": evidence, "n_words": n_words} | counts

    def _hits_in_context(
        self, tokens: EncodedWords
    ) -> Iterator[tuple[int, _Hit, float, bool]]:
        """Yield (row index, hit, context multiplier, is_quoted) for every lexicon hit."""
        raw_tokens = tokens.distinct()
        words = normalise_words(raw_tokens)
        hits = self._hits_by_token(words)
        has_speech_cue, has_address_cue = (
            _contains_any(words, cues)
            for cues in (REPORTED_SPEECH_CUES, SECOND_PERSON_CUES)
        )
        has_hit = np.zeros(len(raw_tokens), bool)
        has_hit[list(hits)] = True
        positions = np.flatnonzero(has_hit[tokens.codes])
        for position, row in zip(
            positions.tolist(), np.searchsorted(tokens.offsets, positions, "right") - 1
        ):
            start = max(tokens.offsets[row], position - CONTEXT_WINDOW)
            window = tokens.codes[
                start : min(tokens.offsets[row + 1], position + CONTEXT_WINDOW + 1)
            ]
            is_quoted = _is_quoted(
                [raw_tokens[code] for code in window], position - start
            )
            factor = _context_factor(
                is_quoted, has_speech_cue[window].any(), has_address_cue[window].any()
            )
            for hit in hits[tokens.codes[position]]:
                yield row, hit, factor, is_quoted

    def _hits_by_token(self, words: EncodedWords) -> dict[int, list[_Hit]]:
        vocabulary = words.distinct()
        term_indices, edits = self.matcher.match(vocabulary)
        token_indices = parent_row_indices(np.diff(words.offsets))
        hits = defaultdict(list)
        for position in np.flatnonzero(term_indices[words.codes] != NO_MATCH):
            code = words.codes[position]
            word = vocabulary[code]
            term = self.terms[term_indices[code]]
            is_misspelt = bool(edits[code])
            if word not in self.innocent:
                hits[token_indices[position]].append(
                    _Hit(
                        word,
                        term.misspelt_odds if is_misspelt else term.odds,
                        is_misspelt,
                    )
                )
        return hits


def predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a struct column with a `score` from 0 to 1 and its supporting metrics, based only on the full `text`.

    Null texts, empty texts and texts with no hits score 0. A model with no terms scores every text 0.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "score double, evidence double, n_words long, n_hits long, n_misspelt long, n_quoted long"
    return apply_text_udf(
        spark, lambda texts: broadcast_model.value.judge(texts), schema
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the `predict_toxicity` fields for every row, including duplicates, without a shuffle."""
    prediction = predict_toxicity(docs.sparkSession, model)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return docs.filter(predict_toxicity(docs.sparkSession, model).score < threshold)


def normalise_words(tokens: list[str]) -> EncodedWords:
    """Split each whitespace-delimited token into lowercase words, removing punctuation and invisible characters."""
    normalised = _WORD_SEPARATOR_PATTERN.sub(" ", _normalise_text("\n".join(tokens)))
    return split_words(pa.array(normalised.split("\n")[: len(tokens)], pa.string()))


def _normalise_text(text: str) -> str:
    return unicodedata.normalize("NFKC", _INVISIBLE_CHAR_PATTERN.sub("", text)).lower()


def _contains_any(words: EncodedWords, cues: frozenset[str]) -> np.ndarray:
    is_cue = pc.is_in(words.vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)
    matching_rows = parent_row_indices(np.diff(words.offsets))[is_cue[words.codes]]
    return np.bincount(matching_rows, minlength=len(words.offsets) - 1) > 0


def _is_quoted(window: list[str], hit_index: int) -> bool:
    """Check whether quotes enclose the hit within the window. Unmatched quotes and longer quotations do not count."""
    is_open = False
    for token in window[:hit_index]:
        is_open = (
            is_open or _OPENING_QUOTE_PATTERN.search(token)
        ) and not _CLOSING_QUOTE_PATTERN.search(token)
    return bool(is_open or _OPENING_QUOTE_PATTERN.search(window[hit_index])) and any(
        map(_CLOSING_QUOTE_PATTERN.search, window[hit_index:])
    )


def _context_factor(is_quoted: bool, is_reported: bool, is_addressed: bool) -> float:
    if is_quoted or is_reported:
        return (_QUOTED if is_quoted else 1) * (_REPORTED if is_reported else 1)
    return _ADDRESSED if is_addressed else 1.0
