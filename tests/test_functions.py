"""Boundary-value tests for column expressions."""

import csv
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tallyfield.functions import csv_fields, recodes
from tallyfield.functions.factors import build_factor
from tallyfield.operators.shaping import round_to_integers
from tallyfield.plans.cleansing.rules import cleanse
from tallyfield.schema import DEMOGRAPHIC
from tests.comparing import collect_rows
from tests.inputs import format_csv_line, make_df


def evaluate_expression(spark, schema: str, values, expression) -> list:
    df = make_df(spark, schema, [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression))]


@pytest.mark.parametrize(
    "question, inputs, outputs",
    [
        (
            "children",
            [None, -1, 1, 20, 21, 85, 88, 99, 100],
            [0, -1, 1, 20, 0, 0, 88, 99, 0],
        ),
        (
            "weight2",
            [None, 120, 7777, 8999, 9000, 9001, 9085, 9998, 9999],
            [0, 120, 0, 8999, 0, 2, 187, 2195, 0],
        ),
        (
            "height3",
            [None, 199, 200, 505, 599, 711, 712, 7777, 9170],
            [0, 199, 24, 65, 159, 95, 712, 7777, 9170],
        ),
    ],
)
def test_cleansing_boundaries(spark, question, inputs, outputs):
    df = make_df(spark, "demographic", [{question: value} for value in inputs])
    assert [
        value for (value,) in collect_rows(cleanse(df, DEMOGRAPHIC).select(question))
    ] == outputs


def test_cleansing_is_idempotent(spark):
    all_codes = spark.range(-5, 10_005).select(
        *[col("id").alias(column) for column in DEMOGRAPHIC.columns]
    )
    cleansed = cleanse(all_codes, DEMOGRAPHIC)
    assert collect_rows(cleanse(cleansed, DEMOGRAPHIC)) == collect_rows(cleansed)


def test_metric_conversions_match_integer_arithmetic(spark):
    codes = range(9001, 9999)
    assert evaluate_expression(spark, "v long", codes, recodes.pounds(col("v"))) == [
        (code - 9000) * 22 // 10 for code in codes
    ]
    assert evaluate_expression(spark, "v long", codes, recodes.inches(col("v"))) == [
        (code - 9000) * 50 // 127 for code in codes
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(-1e15, 1e15), min_size=50))
def test_to_integer_rounds_half_away_from_zero(spark, numbers):
    halves = [
        sign * (whole + 0.5) for sign in (1, -1) for whole in (0, 1, 2, 150, 2**40)
    ]
    numbers = [
        *numbers,
        *halves,
        *[math.nextafter(half, 0) for half in halves],
        999999999999999.0,
    ]
    expected = [
        int(Decimal(number).to_integral_value(ROUND_HALF_UP)) for number in numbers
    ]
    assert (
        evaluate_expression(spark, "v double", numbers, recodes.to_integer(col("v")))
        == expected
    )


def test_numeric_strings_are_cast_to_integers(spark):
    df = make_df(spark, "v string", [("48.0",), ("2013000048.0",), (None,)])
    assert collect_rows(round_to_integers(df, ["v"])) == [(48,), (2013000048,), (None,)]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(st.text(',"a1 \\é\r'), min_size=2, max_size=5), min_size=30))
def test_csv_fields_round_trip(spark, records):
    records = [*records, ['""' * 20_000, "x," * 20_000], [""] * 20_000]
    lines = [
        format_csv_line(record, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for record in records
    ]
    fields = transform(csv_fields.split_fields(col("line")), csv_fields.unquote)
    assert evaluate_expression(spark, "line string", lines, fields) == records * 2


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['1,"2', '1,2"', '"1"2,3', '1, "2"', '"""']
    assert evaluate_expression(
        spark, "line string", lines, csv_fields.split_fields(col("line"))
    ) == [None] * len(lines)


def test_is_numeric_line_accepts_only_plain_decimals(spark):
    valid = ["", "1,,-2.50", '"1.0",""', "9" * 15 + ".1"]
    invalid = [
        "1.",
        ".5",
        "+1",
        " 1",
        "1 ",
        "1e3",
        "NaN",
        "9" * 16,
        '"1,5"',
        "-",
        "1.0.0",
        "1\r",
    ]
    actual = evaluate_expression(
        spark, "line string", valid + invalid, csv_fields.is_numeric_line(col("line"))
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    "question, codes, levels",
    [
        (
            "age",
            [None, 7, 18, 24, 25, 84, 85, 99, 130],
            [None, None, 0, 0, 1, 6, 7, 7, None],
        ),
        ("physhlth", [88, 1, 13, 14, 30, 77, 0], [0, 1, 1, 2, 2, None, None]),
        ("weight2", [109, 110, 9050, 999, 7777], [0, 1, 1, 7, None]),
        ("checkup1", [1, 4, 7, 8], [0, 3, None, 4]),
    ],
)
def test_factor_levels(spark, question, codes, levels):
    factor = build_factor(question)
    assert (
        evaluate_expression(spark, f"{question} double", codes, factor.level) == levels
    )
    assert max(level for level in levels if level is not None) == factor.size - 1
