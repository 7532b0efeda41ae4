"""Tests comparing sketches, sampling, intervals, raking, trimming and record linkage with brute-force references."""

import math
import random
import statistics
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfield.operators.sampling import sample_stratified_exact
from tallyfield.plans.estimation import queries, sql
from tallyfield.plans.estimation.like_for_like import weighted_poor_health
from tallyfield.plans.estimation.linking import link_cases
from tallyfield.plans.estimation.profiles import estimate_key_counts
from tallyfield.plans.estimation.trimming import trim_weights
from tallyfield.schema import ANSWER_ENTITIES
from tallyfield.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.inputs import make_df, read_pandas, read_rows, write_table

KEY = ["_state", "seqno"]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_key_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in collect_rows(run_sql(data_dir, sql.EXACT_KEY_COUNTS))
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_key_counts(spark, data_dir))
    }
    assert estimated == {
        group: pytest.approx(counts, rel=0.05, abs=3) for group, counts in exact.items()
    }


def test_key_estimates_ignore_duplicates_and_row_order(spark):
    id_col = col("id").cast("double")
    columns = {
        "seqno": id_col,
        "_psu": id_col,
        "_state": (id_col % 7 == 0).cast("double"),
        "survey_year": lit(2011),
    }
    df = spark.range(200_000, numPartitions=1).withColumns(columns)
    baseline = estimate_key_counts(df).drop("row_count")
    assert_same_rows(
        estimate_key_counts(df.union(df).repartition(9)).drop("row_count"), baseline
    )
    assert baseline.agg(F.max("seqno_estimate")).first()[0] == pytest.approx(
        200_000, rel=0.03
    )


def test_sample_is_unbiased_ten_percent_with_all_entity_rows(spark, data_dir):
    sample = queries.sample_respondents_by_state(spark, data_dir).toPandas()
    respondents = read_pandas(data_dir, "demographic")[KEY].drop_duplicates()
    sizes = respondents.groupby("_state").size()
    quotas = -(-sizes // 10)
    assert sample.groupby("_state").seqno.nunique().to_dict() == quotas.to_dict()
    assert len(sample) == quotas.sum()
    assert list(sample.sample_weight) == pytest.approx(
        list((sizes / quotas)[sample._state])
    )
    for entity, column in zip(ANSWER_ENTITIES, sample.columns[3:]):
        row_counts = Counter(
            (row["_state"], row["seqno"]) for row in read_rows(data_dir, entity.name)
        )
        assert list(sample[column]) == [
            row_counts[key] for key in zip(sample._state, sample.seqno)
        ]
    respondents["position"] = (
        respondents.groupby("_state").seqno.rank() - 0.5
    ) / respondents._state.map(sizes)
    assert respondents.merge(sample).position.mean() == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )


def test_stratified_sample_has_exact_size_and_ignores_duplicates(spark):
    units = spark.range(60_001).withColumn("stratum", lit(1))
    sample = collect_rows(sample_stratified_exact(units, "stratum", "id", 10))
    assert len(sample) == 6_001
    assert_same_rows(
        sample_stratified_exact(
            units.union(units.where("id < 900")).repartition(3), "stratum", "id", 10
        ),
        sample,
    )
    reseeded_sample = collect_rows(
        sample_stratified_exact(units, "stratum", "id", 10, seed=1)
    )
    assert len(set(sample) & set(reseeded_sample)) == pytest.approx(600, abs=100)


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, data_dir, setting
):
    health = read_pandas(data_dir, "health_status").drop_duplicates().fillna(0)
    tobacco = read_pandas(data_dir, "tobacco_use").drop_duplicates().fillna(0)
    groups = (
        health[~health.genhlth.isin([7, 9])]
        .merge(tobacco, on=KEY)
        .groupby(["_state", "genhlth"])
        .smokday2
    )
    intervals = collect_rows(queries.bootstrap_smoking_intervals(spark, data_dir))
    assert len(intervals) == len(groups)
    assert any(row[2] >= 100 for row in intervals)
    for state, genhlth, pair_count, mean, standard_error, low, high in intervals:
        codes = groups.get_group((state, genhlth))
        assert (pair_count, mean) == (len(codes), pytest.approx(codes.mean()))
        assert codes.min() <= low <= high <= codes.max()
        if pair_count >= 100:
            expected_se = codes.std(ddof=0) / math.sqrt(pair_count)
            assert standard_error == pytest.approx(expected_se, rel=0.15)
            assert (low, high) == pytest.approx(
                (mean - 1.96 * expected_se, mean + 1.96 * expected_se),
                abs=0.6 * expected_se,
            )
    setting("spark.sql.shuffle.partitions", 3)
    assert_same_rows(queries.bootstrap_smoking_intervals(spark, data_dir), intervals)


def test_raking_matches_row_level_reference(spark, data_dir):
    margins = ["sex", "educa", "income2"]
    pdf = read_pandas(data_dir, "demographic")[KEY + margins].drop_duplicates()
    pdf = pdf[
        pdf.sex.between(1, 2) & pdf.educa.between(1, 6) & pdf.income2.between(1, 8)
    ]
    state_counts = pdf.groupby("_state").seqno.transform("size")
    targets = {}
    for margin in margins:
        national_counts = pdf[margin].map(pdf[margin].value_counts())
        observed_level_totals = (
            national_counts.where(~pdf.duplicated(["_state", margin]), 0)
            .groupby(pdf._state)
            .transform("sum")
        )
        targets[margin] = national_counts / observed_level_totals * state_counts
    weights = pd.Series(1.0, pdf.index)
    for margin in margins * 25:
        weights *= targets[margin] / weights.groupby(
            [pdf._state, pdf[margin]]
        ).transform("sum")
    expected = pdf.astype(int).assign(weight=weights).itertuples(index=False)
    assert_same_rows(queries.rake_state_weights(spark, data_dir), expected)


def test_weighted_shares_count_each_respondent_once(spark):
    weights = [
        (48, 1, 2.0),
        (48, 1, 4.0),
        (48, 2, 1.0),
        (48, 3, 9.0),
        (48, 4, 9.0),
        (25, 1, 1.0),
    ]
    health = [
        (1, 48, 5),
        (1, 48, 1),
        (1, 48, 9),
        (2, 48, 2),
        (3, 48, None),
        (5, 48, 4),
        (1, 25, 4),
    ]
    weights_df = make_df(spark, "_state long, seqno long, raked_weight double", weights)
    shares = weighted_poor_health(weights_df, make_df(spark, "health_status", health))
    assert_same_rows(shares, [(48, 2, 0.25, 1.5 / 4, 16 / 10), (25, 1, 1.0, 1.0, 1.0)])


def reference_trimmed_stats(values: list[int]) -> tuple:
    inliers, trim_rounds = values, 0
    while len(inliers) > 1:
        mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
        remaining = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        if remaining == inliers:
            break
        inliers, trim_rounds = remaining, trim_rounds + 1
    return (
        trim_rounds,
        len(values) - len(inliers),
        len(inliers),
        min(inliers),
        max(inliers),
        statistics.fmean(inliers),
    )


def test_outlier_trimming_matches_python_reference(spark, data_dir):
    groups = {}
    for row in read_rows(data_dir, "demographic"):
        weight = row["weight2"] or 0
        if row["sex"] in (1, 2) and 1 <= weight <= 9998 and weight not in (7777, 9000):
            pounds = (weight - 9000) * 22 // 10 if weight > 9000 else weight
            groups.setdefault((row["_state"], row["sex"]), []).append(pounds)
    expected = [
        (*group, *reference_trimmed_stats(values)) for group, values in groups.items()
    ]
    assert_same_rows(queries.trim_weight_outliers(spark, data_dir), expected)


def test_trimming_keeps_weights_at_exactly_three_standard_deviations(spark):
    weights = {1: [97, 103] + [100] * 17, 2: [97, 103] + [100] * 18}
    rows = [
        {"_state": 48, "sex": sex, "weight2": weight}
        for sex, values in weights.items()
        for weight in values
    ]
    expected = [(48, 1, 0, 0, 19, 97, 103, 100.0), (48, 2, 1, 2, 18, 100, 100, 100.0)]
    assert_same_rows(trim_weights(make_df(spark, "demographic", rows)), expected)


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_linking_handles_long_chains_stars_and_cycles(
    spark, tmp_path, setting, links_per_batch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    node_ids = random.Random(5).sample(range(1, 1_000), 301)
    chain = [
        (48, node_ids[i], node_ids[i + step])
        for i in range(1, 300, 2)
        for step in (-1, 1)
    ]
    star = [(48, leaf, 5_000) for leaf in range(2_000, 2_100)]
    cycle = [(25, 1_001, 1_002), (25, 1_002, 1_003), (25, 1_003, 1_001)]
    edges = chain + star + cycle * 2 + [(25, node_ids[1], node_ids[3]), (25, 7, None)]
    write_table(
        tmp_path,
        "interviews",
        [dict(zip(("_state", "seqno", "_psu"), edge)) for edge in edges],
    )
    cases = link_cases(read_table(spark, str(tmp_path), "interviews"))
    assert_matches_sql(cases, str(tmp_path), sql.LINKED_CASES)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_key_counts,
        queries.sample_respondents_by_state,
        queries.bootstrap_smoking_intervals,
        queries.rake_state_weights,
        queries.raked_poor_health_by_state,
        queries.trim_weight_outliers,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
