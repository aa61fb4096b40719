import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.functions.dates import month_start, utc_date, week_start
from adtally.functions.metrics import (
    classify_profit,
    comparable_product_margin,
    expected_conversions_per_click,
)
from adtally.functions.numbers import round_scaled, share_excess
from adtally.functions.parsing import (
    decimal_number,
    json_fields,
    json_number,
    parse_amount,
    parse_count,
)
from adtally.operators.prepare import coerce_count, coerce_numeric
from adtally.sources.schemas import PRODUCTS, SALES
from tests.support import collect_rows, table


def evaluate(spark, texts, *columns):
    return collect_rows(
        spark.createDataFrame([(text,) for text in texts], "text string").select(
            *columns
        )
    )


def create_decimal_pairs_df(spark, pairs, left_col, right_col):
    schema = f"{left_col} decimal(37,8), {right_col} decimal(37,8)"
    return spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], schema)


def test_share_comparison_is_exact_beyond_double_precision(spark):
    cases = {
        ("0.3", "0.4"): 0,
        ("-3", "-4"): 0,
        ("3000000000000000000.00000001", "4000000000000000000"): 1,
        ("2999999999999999999.99999999", "4000000000000000000"): -1,
        ("-3000000000000000000.00000001", "-4000000000000000000"): 1,
        ("1", "-4"): -1,
        ("8e27", "1e28"): 1,
        ("1", "0"): None,
    }
    signs_df = create_decimal_pairs_df(spark, cases, "part", "whole").select(
        F.signum(share_excess("part", "whole", 0.75))
    )
    assert [sign for (sign,) in collect_rows(signs_df)] == list(cases.values())


def test_classify_profit_at_boundary_values(spark):
    cases = {
        ("0", "100"): "no_rentable",
        ("0.007", "0.7"): "break_even",
        ("1.00000001", "100"): "mixto",
        ("0.02999999", "0.3"): "mixto",
        ("0.03", "0.3"): "rentable_10p",
        ("5", "0"): "mixto",
        ("5", "-1"): "break_even",
    }
    classes_df = create_decimal_pairs_df(spark, cases, "margin", "revenue").select(
        classify_profit()
    )
    assert [name for (name,) in collect_rows(classes_df)] == list(cases.values())


def test_unknown_forecast_model_raises():
    with pytest.raises(ValueError, match="unknown forecast model"):
        expected_conversions_per_click("guess")


def test_equal_margins_compare_as_equal(spark):
    products = table(
        spark,
        PRODUCTS,
        "sale_price unit_cost",
        (0.3, 0.1),
        (3, 1),
        (51.2, 51.1),
        (51.2, 51.3),
        (0, 5),
    )
    margins = [
        str(margin)
        for (margin,) in collect_rows(products.select(comparable_product_margin()))
    ]
    assert margins == ["66.666667", "66.666667", "0.195313", "-0.195313", "0.000000"]


def test_rounding_matches_numpy(spark):
    values = [1.015, 1.005, 0.125, 0.375, -2.675, 12345678.905]
    rounded = evaluate(spark, map(str, values), round_scaled("text", 2))
    assert [value for (value,) in rounded] == list(np.round(values, 2))


def test_date_truncation_uses_utc(spark):
    sales = table(
        spark,
        SALES,
        "sold_at",
        ("2025-08-31T23:59:59.999999",),
        ("1969-12-31T23:59:59.5",),
    )
    day = utc_date("sold_at")
    assert collect_rows(sales.select(day, week_start(day), month_start(day))) == [
        (date(2025, 8, 31), date(2025, 8, 25), date(2025, 8, 1)),
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)),
    ]


def test_coerces_strings_to_amounts_and_counts(spark):
    cases = {
        "3.7": ("3.7", 3),
        "-3.7": ("-3.7", -3),
        "2.99999": ("3", 2),
        "6." + "9" * 60: ("7", 6),
        "699999999999999999999999999999e-29": ("7", 6),
        "-0.00999999e2": ("-1", 0),
        "99999": ("99999", 99999),
        " 1e3 ": ("1000", 1000),
        "-0.00005": ("-0.0001", 0),
        "99999999999999.99994": ("99999999999999.9999", 99999999999999),
        **dict.fromkeys(
            ["99999999999999.99995", "1e-999999999", "1e999999999", "0e99"], ("0", 0)
        ),
        **dict.fromkeys(["abc", "NaN", "Infinity", "12,50", "", None], ("0", 0)),
    }
    strings_df = spark.createDataFrame(
        [(text, text) for text in cases], "amount string, count string"
    )
    coerced_df = coerce_count(coerce_numeric(strings_df, ["amount"]), ["count"])
    assert collect_rows(coerced_df) == [
        (Decimal(amount), count) for amount, count in cases.values()
    ]


def test_coerces_non_finite_and_null_doubles_to_zero(spark):
    values = [2.99999, float("nan"), float("inf"), None]
    doubles_df = spark.createDataFrame(
        [(value, value) for value in values], "amount double, count double"
    )
    assert collect_rows(
        coerce_count(coerce_numeric(doubles_df, ["amount"]), ["count"])
    ) == [(3, 2), (0, 0), (0, 0), (0, 0)]


def test_json_number_accepts_only_json_syntax(spark):
    valid = ["0", " -1.5 ", "2.5E+1"]
    invalid = ["+1", ".5", "5.", "007", "1\n", "\t1", "1d", "0x1", "١"]
    actual = evaluate(spark, valid + invalid, json_number(F.col("text")))
    assert [text for (text,) in actual] == valid + [None] * len(invalid)


def test_decimal_number_accepts_lenient_formats(spark):
    cases = {"+5": 5, ".5": Decimal("0.5"), "5.": 5, " 007 ": 7, "-5.e1": -50}
    cases |= dict.fromkeys([".", "+", "1d", "\t1", "١"])
    assert evaluate(spark, cases, parse_amount(decimal_number(F.col("text")))) == [
        (value,) for value in cases.values()
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r"-?(0|[1-9][0-9]{0,15})(\.[0459]{1,30})?(e-?[0-9])?", fullmatch=True
        ),
        min_size=20,
    )
)
def test_parses_json_numbers_exactly(spark, numbers):
    def compute_expected(number):
        amount = Decimal(number).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=99)
        )
        return (amount, int(Decimal(number))) if abs(amount) < 10**14 else (None, None)

    field = json_fields(F.col("text"), ["a"])["a"]
    parsed = evaluate(
        spark,
        [f'{{"a": {number}}}' for number in numbers],
        parse_amount(field),
        parse_count(field),
    )
    assert parsed == [compute_expected(number) for number in numbers]


def test_json_validation_matches_strict_parser(spark):
    # Deliberately corrupt a synthetic JSON document by truncating, deleting and inserting at every position.
    valid_json = r'{"n": "x\"1,\\", "a": -1.5e2, "in": {"a": [1, null]}, "b": null}'
    positions = range(len(valid_json) + 1)
    texts = [valid_json[:i] for i in positions] + [
        valid_json[:i] + valid_json[i + 1 :] for i in positions
    ]
    texts += [
        valid_json[:i] + char + valid_json[i:]
        for i in positions
        for char in "\"\\,}]{0. \n'"
    ]
    texts += [
        "null",
        "[]",
        "[{}]",
        "1",
        '""',
        "{},{}",
        "{}{}",
        '{"a": NaN}',
        '{"a": 1, "a": 2}',
        "{1: 2}",
        '{"A": 1}',
    ]

    def reject_constant(constant):
        raise ValueError(constant)

    def compute_expected(text):
        try:
            value = json.loads(
                text, parse_float=str, parse_int=str, parse_constant=reject_constant
            )
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return (text, False, None)
        number_match = re.fullmatch(r"-?[0-9.e]+", str(value.get("a")))
        return (text, True, number_match and number_match[0])

    fields = json_fields(F.col("text"), ["a", "b"])
    assert evaluate(
        spark, texts, "text", fields.isNotNull(), json_number(fields["a"])
    ) == list(map(compute_expected, texts))
