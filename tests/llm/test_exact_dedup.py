import hashlib
import re

import pytest
from pyspark.sql import functions as F

from adtally.llm.bloom import BloomFilter, bloom_anti_join
from adtally.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan, collect_rows

LONG_TEXT = "word " * 200_000
ROWS = [
    *[
        (1, "ab c"),
        (2, "a\tb\r\nc"),
        (3, " a\x0bb\x0cc"),
        (4, "ab\u00a0c"),
        (5, "Abc"),
        (6, None),
        (7, ""),
        (8, " "),
    ],
    *[
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
        (None, "nameless"),
        (10, LONG_TEXT + "x"),
        (11, LONG_TEXT + "y"),
    ],
    *[(12, "é😀"), (13, "é 😀")],
]


def test_duplicate_groups_handles_edge_cases(spark):
    result = duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, ROWS))
    ).toArrow()
    expected = [
        (1, 2, 3),
        (2, 2, 3),
        (3, 2, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 8, 3),
        (7, 8, 3),
        (8, 8, 3),
        (9, 9, 3),
    ]
    expected += [
        (9, 9, 3),
        (None, 9, 3),
        (None, None, 1),
        (10, 10, 1),
        (11, 11, 1),
        (12, 13, 2),
        (13, 13, 2),
    ]
    assert_rows(
        result,
        "doc_id keep_id group_size kept",
        [(*row, row[0] == row[1]) for row in expected],
    )
    assert (13, hashlib.sha256("é😀".encode()).hexdigest()) in collect_rows(
        result, "doc_id text_sha256"
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns
    assert_rows(
        deduplicated,
        "doc_id rank",
        [(doc_id, "rank") for doc_id in (2, 4, 5, 8, 9, None, 10, 11, 13)],
    )


def test_undersized_bloom_filter_does_not_affect_results(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    counts_df = (
        duplicate_groups(docs, max_filter_bytes=1).groupBy("group_size", "kept").count()
    )
    assert_rows(
        counts_df, None, [(1, True, 40_000), (20_000, True, 1), (20_000, False, 19_999)]
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    keys_df = spark.range(50_000).union(spark.range(1000))
    candidates_df, unique_df = BloomFilter.build(
        keys_df, F.col("id"), at_least=2
    ).split(keys_df, "id")
    [(duplicate_count, candidate_count)] = collect_rows(
        candidates_df.agg(F.count_if(F.col("id") < 1000), F.count("*"))
    )
    assert duplicate_count == 2000 and candidate_count < 2500
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_bloom_anti_join_keeps_unmatched_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")]
        )
    )
    excluded_ids_df = spark.createDataFrame([(2,), (None,), (7,)], "doc_id int")
    assert_rows(
        bloom_anti_join(docs, excluded_ids_df), "text", [("a",), ("d",), ("e",)]
    )


@pytest.mark.parametrize("operator", [duplicate_groups, drop_exact_duplicates])
def test_handles_empty_input_and_uses_no_python_udfs(spark, operator):
    result = operator(spark.range(0).selectExpr("id AS doc_id", "string(id) AS text"))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    assert result.count() == 0
