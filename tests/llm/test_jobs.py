"""Integration tests for the LLM jobs and the corpus pipeline, run on the sample corpus."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adtally.llm import jobs, sql
from adtally.llm.recipe import WORD_TOKENIZER
from adtally.llm.tables import SCHEMAS
from adtally.llm.tokens import tokenizer_path
from adtally.sources.scratch import checkpoint_result
from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.llm.test_jaccard import cluster_brute_force
from tests.llm.test_packing import assert_contiguous
from tests.support import assert_rows, assert_same, collect_rows


@pytest.fixture(scope="module")
def docs(small):
    return pq.read_table(f"{small}/documents.parquet")


@pytest.fixture(scope="module")
def toxic(small):
    return dict(collect_rows(pq.read_table(f"{small}/labels.parquet"), "doc_id toxic"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.archive_pages, sql.ARCHIVED_PAGES),
        (jobs.embedding_duplicates, sql.EMBEDDING_DUPLICATES),
        (jobs.exact_duplicate_documents, sql.EXACT_DUPLICATES),
        (jobs.chat_transcripts, sql.CHAT_TRANSCRIPTS),
        (jobs.document_shards, sql.DOCUMENT_SHARDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, small, job, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{small}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    result = job(spark, small)
    assert result.columns == expected.column_names
    assert_same(result, expected)


def test_token_digests_match_reference_tokenizer(spark, small, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    encodings = tokenizer.encode_batch(
        docs["text"].to_pylist(), add_special_tokens=False
    )
    for doc_id, ids in zip(
        docs["doc_id"].to_pylist(), (encoding.ids for encoding in encodings)
    ):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(jobs.token_round_trip(spark, small), None, expected)


def test_near_duplicates_match_brute_force(spark, small, docs):
    expected = cluster_brute_force(collect_rows(docs, "doc_id text"))
    assert_rows(jobs.near_duplicate_documents(spark, small), None, expected)


def test_language_accuracy_on_held_out_documents(spark, small, docs):
    labels = dict(collect_rows(docs, "doc_id lang"))
    predictions = dict(
        collect_rows(
            jobs.document_languages(spark, small).filter("held_out"), "doc_id lang_pred"
        )
    )
    assert predictions.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(
        labels[doc_id] == language for doc_id, language in predictions.items()
    ) >= 0.98 * len(predictions)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    source = data_root / "sf0.1"
    labels = dict(
        collect_rows(pq.read_table(source / "labels.parquet"), "doc_id toxic")
    )
    predictions = collect_rows(
        jobs.document_toxicity(spark, str(source)).filter("held_out"),
        "doc_id predicted",
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _ in predictions)
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )


def test_each_stage_drops_expected_documents(spark, small, docs, toxic):
    clean = [
        text
        for doc_id, text in collect_rows(docs, "doc_id text")
        if toxic.get(doc_id) == 0 and len(text) > 2000
    ]
    toxic_text = max(
        (text for _, text in collect_rows(docs, "doc_id text")),
        key=lambda text: text.count(" idiot "),
    )
    valid_rows = [(1, clean[0]), (None, clean[1] * 100)]
    dropped_by_stage = {
        "language_id": list(enumerate(EDGE_CASE_TEXTS[:3], start=10)),
        "toxicity": [(2, toxic_text)],
        "exact_dedup": [(1, clean[0]), (0, clean[0].replace(" ", "", 3))],
        "near_dedup": [(3, clean[0] + " and the end")],
    }
    remaining = valid_rows + [row for rows in dropped_by_stage.values() for row in rows]
    df = with_conflicting_columns(
        create_df(
            spark, SCHEMAS["documents"], [(*row, None, None, None) for row in remaining]
        )
    )
    columns = df.columns
    for name, stage in corpus_pipeline.STAGES:
        df = checkpoint_result(stage, spark, df, small)
        if name in dropped_by_stage:
            for row in dropped_by_stage[name]:
                remaining.remove(row)
            assert df.columns == columns
            assert_rows(df, "doc_id text", remaining)
    assert set(collect_rows(df, "doc_id")) == {(1,), (None,)}
    assert_contiguous(df, 1024)


def test_pipeline_retains_most_documents_and_packs_efficiently(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny).toArrow()
    assert 150 < len(set(packed["doc_id"])) < 190
    assert (
        assert_contiguous(packed, 1024)
        <= 1.03 * sum(packed["length"].to_pylist()) / 1024
    )
