"""Tests for language identification, using synthetic languages that each have their own syllable list."""

import random

import pytest

from adtally.errors import JobError
from adtally.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import create_documents_df, create_df, with_conflicting_columns
from tests.support import assert_rows, collect_rows

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ki ko ta to na ni ma mo ru".split(),
    "bb": "sch ung ber ei en ta ü keit ge na".split(),
    "cc": "да ни ко ст ов пр ли же ра мы".split(),
    "unlearned": "θα λο πε ξι ψυ ωρ γη βα ζε φο".split(),
}


def generate_text(language, rng, num_words=40):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    rows = [
        (n, generate_text(language, rng), language)
        for n, language in enumerate(["aa", "bb", "aa", "cc"] * 60)
    ]
    return [
        *rows,
        rows[0],
        (None, generate_text("bb", rng), "bb"),
        (900, None, "dd"),
        (901, "123", "ee"),
        (902, "abc", None),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_language_model(
        with_conflicting_columns(create_df(spark, SCHEMA, labelled)),
        docs_per_language=50,
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, labelled, model):
    assert list(model.dictionaries) == ["aa", "bb", "cc"]
    assert (
        fit_language_model(
            create_df(spark, SCHEMA, labelled[::-1], 5), docs_per_language=50
        )
        == model
    )


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, model):
    rng = random.Random(2)
    cases = [
        (language, num_words)
        for language in ("aa", "bb", "cc")
        for num_words in [8, 30, 200] * 10 + [100_000]
    ]
    texts = [generate_text(language, rng, num_words) for language, num_words in cases]
    noisy_texts = [
        text.upper().replace(" ", "!! ") if n % 2 else text
        for n, text in enumerate(texts)
    ]
    result = identify_languages(
        create_documents_df(spark, noisy_texts), model
    ).toArrow()
    assert_rows(
        result,
        "doc_id lang_pred rejected",
        [(n, language, False) for n, (language, _) in enumerate(cases)],
    )
    assert all(0.5 < score <= 1 for score in result["score"].to_pylist())


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(3)
    text = f"{generate_text('aa', rng, 3000)} {generate_text('bb', rng, 20_000)}"
    assert collect_rows(
        identify_languages(create_documents_df(spark, [text]), model), "lang_pred"
    ) == [("bb",)]


def test_rejects_unidentifiable_texts(spark, model):
    rng = random.Random(4)
    valid_text = generate_text("cc", rng)
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! \u0301 ²"),
        (3, "語"),
        (4, generate_text("unlearned", rng)),
        (5, valid_text),
        (5, valid_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, valid_text)])
    )
    predictions_df = identify_languages(docs, model).filter("doc_id < 4")
    expected = [
        (0, "und", 0, True),
        (1, "und", 0, True),
        (2, "und", 0, True),
        (3, "aa", 0, True),
    ]
    assert_rows(predictions_df, "doc_id lang_pred score rejected", expected)
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert_rows(
        identified_df, "doc_id score", [(5, "score"), (5, "score"), (None, "score")]
    )


def test_single_language_model_has_margin_of_one(spark, model):
    monolingual_model = LanguageModel({"aa": model.dictionaries["aa"]})
    assert_rows(
        identify_languages(create_documents_df(spark, ["kato"]), monolingual_model),
        "lang_pred margin rejected",
        [("aa", 1, False)],
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).count() == 0
    empty_model = fit_language_model(create_df(spark, SCHEMA, []))
    assert_rows(
        identify_languages(create_documents_df(spark, ["words"]), empty_model),
        "lang_pred rejected",
        [("und", True)],
    )


def test_fit_rejects_too_many_distinct_labels(spark):
    with pytest.raises(JobError, match="languages"):
        fit_language_model(
            spark.range(1000).selectExpr(
                "id AS doc_id", "'x' AS text", "string(id) AS lang"
            )
        )
