"""Test operators against reference implementations that use plain joins or loops."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from tallyfield.functions.factors import Factor
from tallyfield.operators import crosstabs, pairs
from tallyfield.operators.components import connected_components
from tallyfield.operators.joins import Cohort, join_respondents
from tallyfield.operators.least_squares import fit_least_squares_by_group
from tallyfield.operators.lookups import salted_lookup_join
from tallyfield.operators.ranking import limit_per_group
from tallyfield.operators.repeats import select_distinct_rows
from tallyfield.operators.sizing import ROW_LIMIT_SETTING
from tallyfield.plans.cleansing.queries import repair_implausible_measures
from tallyfield.plans.estimation.queries import link_repeat_interviews
from tallyfield.plans.exploration.queries import join_years_on_children
from tallyfield.plans.ingest.queries import csv_schema_profile
from tallyfield.plans.modelling.queries import upsert_health_from_feed
from tallyfield.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.inputs import make_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, awkward_dir, monkeypatch, how):
    monkeypatch.setattr(pairs, "ROWS_PER_CHUNK", 7)
    care, health = (
        read_table(spark, awkward_dir, name)
        for name in ("health_care", "health_status")
    )
    assert_same_rows(
        join_respondents(care, health, how, hot_pairs=20),
        care.join(health, ["seqno", "_state"], how),
    )


def test_hot_key_join_output_is_spread_across_partitions(spark):
    hot_key_df = spark.range(1_500).withColumns({"_state": lit(48), "seqno": lit(1)})
    mostly_null = when(col("id") < 100, col("id"))
    joined = join_respondents(
        *(hot_key_df.withColumn(name, mostly_null).drop("id") for name in "ab")
    )
    sizes = [
        size for _, size in collect_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 1_500**2
    assert max(sizes) < sum(sizes) / 3


def assert_balanced_partitions(df: DataFrame, expected_count: int) -> None:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    assert (
        sum(sizes) == expected_count
        and len(sizes) >= 16
        and max(sizes) <= 3 * np.median(sizes)
    )


@pytest.fixture
def one_third_hot(spark, setting) -> DataFrame:
    """Return skewed data where respondent 0 has a third of the rows, with 16 shuffle partitions and AQE disabled."""
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    seqno = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(48_000, numPartitions=16).select(
        seqno.alias("seqno"), lit(48).alias("_state"), "id"
    )


def test_left_join_avoids_skew_on_unmatched_hot_key(one_third_hot):
    right_df = one_third_hot.filter("seqno > 0").withColumnRenamed("id", "match")
    assert_balanced_partitions(
        join_respondents(one_third_hot, right_df, "left"), 48_000
    )


def test_one_to_many_join_avoids_skew(one_third_hot):
    assert_balanced_partitions(
        join_respondents(one_third_hot.drop("id").distinct(), one_third_hot), 48_000
    )


def test_lookup_join_salts_hot_key(one_third_hot):
    joined = salted_lookup_join(
        one_third_hot,
        one_third_hot.groupBy("seqno").count(),
        ["seqno"],
        "count",
        48_000,
        lit(0),
    )
    assert_balanced_partitions(
        joined.filter(col("count") == when(col("seqno") == 0, 16_000).otherwise(1)),
        48_000,
    )


@pytest.mark.parametrize("hub", [-5, 10**9])
def test_connected_components_avoids_skew_on_high_degree_node(one_third_hot, hub):
    neighbour = when(col("seqno") == 0, hub).otherwise(col("id") + 10**6)
    components = connected_components(
        one_third_hot.select("id", array(neighbour)).toDF("node", "neighbours")
    )
    assert_balanced_partitions(components, 48_000)
    assert components.filter(col("component") == min(hub, 0)).count() == 16_000


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("parity", [0, 1])
def test_large_cohort_split_matches_semi_and_anti_joins(
    spark, request, setting, tables, parity
):
    setting(ROW_LIMIT_SETTING, 5)
    demographic, care = (
        read_table(spark, request.getfixturevalue(tables), name)
        for name in ("demographic", "health_care")
    )
    cohort_df = demographic.filter(col("seqno") % 2 == parity)
    members, non_members = Cohort(cohort_df).split(care, hot_rows=20)
    assert_same_rows(members, care.join(cohort_df, ["seqno", "_state"], "left_semi"))
    assert_same_rows(
        non_members, care.join(cohort_df, ["seqno", "_state"], "left_anti")
    )


def test_large_cohort_split_spreads_hot_key_across_partitions(spark, setting):
    setting(ROW_LIMIT_SETTING, 5)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    seqno = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(36_000, numPartitions=4).select(
        seqno.alias("seqno"), lit(48).alias("_state")
    )
    key_partitions = collect_rows(
        Cohort(df).split(df).members.select("seqno", spark_partition_id())
    )
    assert len(key_partitions) == 36_000
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) == 4


def test_unsupported_join_type_raises(spark):
    df = make_df(spark, "survey_member", [])
    with pytest.raises(ValueError):
        join_respondents(df, df, "full")


@pytest.mark.parametrize("groups", [3, 50])
def test_limit_per_group_caps_row_count(spark, groups):
    rows = [
        (group or None, value) for group in range(groups) for value in range(group + 1)
    ]
    limited_rows = collect_rows(
        limit_per_group(make_df(spark, "g long, v long", rows), "g", 2)
    )
    assert len(set(limited_rows)) == len(limited_rows) == 2 * groups - 1
    assert set(limited_rows) <= set(rows)


def test_rows_differing_only_in_unselected_columns_are_not_duplicates(spark):
    floats = (None, 0.0, -0.0, 1.0, 1.5)
    integers = (None, 0, 1)
    strings = (None, "", "a")
    rows = (
        list(
            itertools.product([1], floats, floats, integers, integers, strings, strings)
        )
        * 2
    )
    df = make_df(
        spark, "k long, a double, b double, c long, d long, e string, f string", rows
    )
    assert_same_rows(select_distinct_rows(df, "k", "c"), df.distinct().select("k", "c"))


def test_level_crosstab_matches_reference_loop(spark, setting, monkeypatch):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(crosstabs, "_CHUNK_ROWS", 20)
    sizes = dict(zip("abcdef", (2, 251, 1, 5, 9, 4)))
    rng = random.Random(6)
    rows = [
        [
            rng.choice([None, 0, size - 1, rng.randrange(size)])
            for size in sizes.values()
        ]
        for _ in range(400)
    ]
    factors = {name: Factor(col(name), size) for name, size in sizes.items()}
    df = make_df(spark, ", ".join(f"{name} int" for name in sizes), rows)
    space = crosstabs.LevelSpace(factors)

    expected = np.zeros((space.size, space.size))
    for row in rows:
        level_indices = [
            span.start + level
            for span, level in zip(space.spans, row)
            if level is not None
        ]
        expected[np.ix_(level_indices, level_indices)] += 1
    actual = crosstabs.compute_level_crosstab(
        df.select(crosstabs.levels_column(factors.values())), space
    )
    assert (actual == expected).all()


def test_least_squares_fits_valid_groups_and_returns_null_for_degenerate_groups(spark):
    rng = random.Random(3)
    points = [
        (rng.randint(0, 9), rng.randint(0, 9), rng.randint(0, 30)) for _ in range(40)
    ]
    rows = (
        [("fine", *point) for point in points]
        + [("fine", None, 1, 1)]
        + [("few", *point) for point in points[:29]]
    )
    rows += [("dependent", a, 3 * a + 1, y) for a, _, y in points] + [
        ("constant input", a, 7, y) for a, _, y in points
    ]
    rows += [("constant target", a, b, 3) for a, b, _ in points]
    fitted = fit_least_squares_by_group(
        make_df(spark, "g string, a long, b long, y long", rows),
        ["g"],
        "y",
        ["a", "b"],
        30,
    )
    fits = {group: fit for group, _, *fit in collect_rows(fitted)}

    design = np.array([(1, a, b) for a, b, _ in points])
    target = np.array([y for *_, y in points])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
    assert fits.pop("fine") == pytest.approx(
        [*coefficients, 1 - rss / target.var() / len(target)]
    )
    assert list(fits.values()) == [[None] * 4] * 4
