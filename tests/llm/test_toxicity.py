"""Tests for toxicity scoring. All insults and surrounding texts are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.lexicon import NO_MATCH, LexiconMatcher, max_edit_distance
from adtally.llm.toxic_terms import fit_toxicity
from adtally.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows

MODEL = ToxicityModel.of_terms(
    {"Nitwit": 0.9, "blockhead": 0.9, "oaf": 0.6, "dunder*": 0.9},
    innocent=["blockheart"],
)
LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.from_regex(r"[aé]{1,11}\*?", fullmatch=True), max_size=8), st.integers()
)
def test_lexicon_matcher_matches_brute_force_edit_distance(terms, seed):
    def find_best_match(word):
        stems = [
            (0, n)
            for n, term in enumerate(terms)
            if term.endswith("*") and word.startswith(term[:-1])
        ]
        distances = [
            (edit_distance(word, term), n)
            for n, term in enumerate(terms)
            if not term.endswith("*")
        ]
        return min(
            stems
            + [
                pair
                for pair in distances
                if pair[0] <= max_edit_distance(terms[pair[1]])
            ],
            default=(0, NO_MATCH),
        )

    rng = random.Random(seed)
    words = ["".join(rng.choices("aaaééé😀", k=rng.randrange(15))) for _ in range(40)]
    term_indices, edit_counts = LexiconMatcher(terms).match(words)
    assert list(zip(edit_counts, term_indices)) == list(map(find_best_match, words))


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("what a NITWIT!!", True),
        ("what a n1twit", True),
        ("what a n*twit", True),
        ("what a ｎｉｔ\u200bｗｉｔ", True),
        ("well,blokhed,well", True),
        ("such dunderheadedness", True),
        ("what an oaf", False),
        ("you are an oaf", True),
        ("an oak and a blockheart", False),
        ('the sign read "go home, nitwit" in red', False),
        ("the sign read «nitwit».", False),
        ("they called him a nitwit", False),
        ('the "sign" of a nitwit in "red"', True),
        ('"a stray mark, nitwit', True),
        ("he said so. " + "and then " * 10 + "nitwit", True),
        ("calm " * 100_000 + "nitwit", True),
    ],
    ids=lambda value: str(value)[:30],
)
def test_flags_misspellings_but_not_quoted_or_reported_speech(text, is_toxic):
    scores = MODEL.judge(pa.array(['he said "', text, '" you']))["score"]
    assert list(scores >= THRESHOLD) == [False, is_toxic, False]


def test_scoring_and_filtering_handle_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "calm"),
        *[(50, 'nitwit nitwlt "oaf"')] * 2,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    scored_df = score_toxicity(docs, MODEL).selectExpr(
        "doc_id", "round(score, 2)", "n_hits", "n_misspelt", "n_quoted"
    )
    assert_rows(
        scored_df,
        None,
        [(doc_id, 0, 0, 0, 0) for doc_id, _ in rows[:-2]] + [(50, 0.93, 3, 1, 1)] * 2,
    )
    clean_df = drop_toxic(docs, MODEL)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df, "doc_id text", rows[:-2])


def test_learned_lexicon_generalizes_to_unseen_texts(spark):
    rng = random.Random(7)
    insults = ["nitwit", "blockhead", "dunderhead", "dunderpate", "dunderwhelp"]

    def make_text(*extra_words):
        words = [*generate_words(rng, 40, 500), *extra_words]
        rng.shuffle(words)
        return " ".join(words)

    toxic = [make_text(*rng.sample(insults, 2)) for _ in range(60)] + [
        make_text("nitwit", "blockhead", "bystander")
    ] * 40
    clean = [make_text("outwit", "nitwin") for _ in range(200)] + [None, ""]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (0, 0),
        (None, 1),
        (150, None),
        (999, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(create_documents_df(spark, toxic + clean)),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert {term.text for term in model.terms} == {"nitwit", "blockhead", "dunder*"}

    unseen = {
        ("blokhead", "bl0ckhead"): True,
        ("dunderwit", "nitwit"): True,
        ("nitwin", "bystander"): False,
        (): False,
    }
    scores = model.judge(pa.array([make_text(*extra_words) for extra_words in unseen]))[
        "score"
    ]
    assert list(scores >= THRESHOLD) == list(unseen.values())


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 0)]], ids=["no labels", "too few"])
def test_handles_insufficient_labels_and_empty_input(spark, labels):
    docs = create_documents_df(spark, ["nitwit", "calm"], 1)
    model = fit_toxicity(docs, create_df(spark, LABEL_SCHEMA, labels))
    assert_rows(score_toxicity(docs, model), "score", [(0,), (0,)])
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0
