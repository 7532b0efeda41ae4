"""Test that deduplication removes exact duplicates and shuffles only narrow rows. All interviews are synthetic."""

import itertools
import math
import re

import pytest
from pyspark.sql import DataFrame
from tallyfield.operators.repeats import deduplicate_rows, select_distinct_rows
from tallyfield.plans.analysis.associations import ORDINAL_QUESTIONS
from tallyfield.plans.analysis.queries import (
    answer_correlations,
    risk_factor_associations,
)
from tallyfield.plans.analysis.sql import FACTOR_ASSOCIATIONS
from tallyfield.schema import KEY, STAGED_ANSWERS
from tallyfield.sources.tables import read_distinct_interviews, read_table
from tests.comparing import assert_matches_sql, collect_rows
from tests.inputs import make_df, write_table

_EDGE_CASE_CODES = (
    None,
    0.0,
    -0.0,
    1.0,
    1.5,
    127.0,
    128.0,
    -128.0,
    -129.0,
    257.0,
    1e14,
    1e14 + 1,
    math.inf,
    math.nan,
)


@pytest.fixture
def odd_interviews(spark) -> DataFrame:
    """Return duplicated rows with null and repeated keys, null and empty remarks, and codes in and out of TINYINT range."""
    columns = ("seqno", "_state", "remark", "age", "genhlth")
    rows = itertools.product(
        (None, 1, 2), (None, 48), (None, "", "a"), _EDGE_CASE_CODES, _EDGE_CASE_CODES
    )
    return make_df(spark, "interviews", [dict(zip(columns, row)) for row in rows] * 2)


@pytest.fixture
def shuffled_by(capsys):
    """Return a function that extracts the shuffle key names from a DataFrame's physical plan."""

    def get_shuffle_keys(df: DataFrame) -> set[str]:
        df.explain()
        return set(
            re.findall(
                r"(\w+)#",
                " ".join(re.findall(r"\bExchange .*", capsys.readouterr().out)),
            )
        )

    return get_shuffle_keys


def assert_identical(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that column names, types and rows match with no tolerance, treating NaN as equal to NaN."""
    assert actual.dtypes == expected.dtypes
    assert sorted(map(repr, collect_rows(actual))) == sorted(
        map(repr, collect_rows(expected))
    )


def test_deduplication_preserves_edge_case_values_and_null_keys(odd_interviews):
    extended_df = odd_interviews.selectExpr(
        "*", "remark AS codes", "seqno AS Originals", "age AS `form.rev`"
    )
    for df in (
        extended_df,
        extended_df.limit(0),
        extended_df.select("seqno", "age"),
        extended_df.select("remark"),
    ):
        assert_identical(deduplicate_rows(df), df.distinct())


def test_correlations_shuffle_packed_codes_instead_of_answer_columns(
    spark, small_dir, shuffled_by
):
    shuffle_keys = shuffled_by(answer_correlations(spark, small_dir))
    assert "codes" in shuffle_keys and shuffle_keys.isdisjoint(STAGED_ANSWERS)


def test_select_distinct_rows_preserves_values_in_wide_projection(odd_interviews):
    columns = (*KEY, "survey_year", *ORDINAL_QUESTIONS)
    for df in (odd_interviews, odd_interviews.limit(0)):
        assert_identical(
            select_distinct_rows(df, *columns), df.distinct().select(*columns)
        )


def test_filters_on_wide_projection_are_pushed_below_shuffle(
    spark, small_dir, setting, capsys
):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    interviews = read_distinct_interviews(spark, small_dir, *ORDINAL_QUESTIONS)
    interviews.filter("survey_year = 2011 AND _state = 48 AND age > 40").explain()
    post_shuffle, pre_shuffle = capsys.readouterr().out.split("Exchange ")
    assert "Filter" not in post_shuffle and "EqualTo(survey_year,2011)" in pre_shuffle


def test_associations_exclude_seqno_from_shuffle(spark, small_dir, capsys):
    risk_factor_associations(spark, small_dir).explain()
    plan_nodes = " ".join(
        re.findall(r"\b(?:Exchange |HashAggregate).*", capsys.readouterr().out)
    )
    assert "fingerprint_a" in plan_nodes and "seqno" not in plan_nodes


def test_associations_count_interviews_differing_only_in_seqno(spark, tmp_path):
    columns = ("seqno", "_state", "smoke100", "genhlth")
    rows = list(
        itertools.product(
            (None, 0, 1, 1.25, 999_999_999_999_999),
            (None, 48),
            (None, 1, 2, 257),
            (None, 1, 5),
        )
    )
    rows += [(seqno, 48, 1, 5) for seqno in range(2, 12)]
    write_table(
        tmp_path, "interviews", [dict(zip(columns, row)) for row in rows], "first"
    )
    write_table(
        tmp_path, "interviews", [dict(zip(columns, row)) for row in rows[::2]], "again"
    )
    associations = risk_factor_associations(spark, str(tmp_path))
    assert collect_rows(
        associations.filter("row_count > 0").select("factor", "row_count")
    ) == [("smoke100", 50)]
    assert_matches_sql(associations, str(tmp_path), FACTOR_ASSOCIATIONS)
