"""Validate models against NumPy reference fits, holdout rows, and synthetic interviews with known ground truth."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallyfield.functions import factors
from tallyfield.plans.learning import plausibility, queries
from tallyfield.plans.learning.pooled_estimates import (
    imputed_state_estimates,
    pool_estimates,
)
from tallyfield.plans.learning.predictions import impute_income, score_smokers
from tallyfield.plans.learning.regressions import poor_health_odds
from tallyfield.plans.learning.segments import segment_health
from tallyfield.sources.tables import read_distinct_interviews, read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.inputs import make_edge_case_interviews, make_df, read_pandas, write_table

HEALTH_ANSWERS = ["genhlth", "physhlth", "menthlth"]


@pytest.fixture(scope="module")
def many_awkward_dir(tmp_path_factory) -> str:
    """Write a large edge-case dataset. Complete cases are rare, so a unique regression fit needs thousands of rows."""
    data_dir = tmp_path_factory.mktemp("many_awkward")
    write_table(
        data_dir,
        "interviews",
        [
            row | {"remark": None}
            for row in make_edge_case_interviews(random.Random(4), 8_000)
        ],
    )
    return str(data_dir)


def read_labelled_interviews(data_dir: str) -> pd.DataFrame:
    pdf = read_pandas(data_dir, "interviews").drop_duplicates()
    has_label = (pdf.smoke100 == 2) | (
        (pdf.smoke100 == 1) & pdf.smokday2.isin([1, 2, 3])
    )
    return pdf[has_label].assign(
        smoker=(pdf.smoke100 == 1) & (pdf.smokday2 < 3), constant=1
    )


def filter_valid_days(pdf: pd.DataFrame) -> pd.DataFrame:
    valid_codes = [*range(1, 31), 88]
    return pdf[pdf.physhlth.isin(valid_codes) & pdf.menthlth.isin(valid_codes)]


@pytest.mark.parametrize("tables", ["medium_dir", "many_awkward_dir"])
def test_poor_health_odds_match_maximum_likelihood_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = read_labelled_interviews(data_dir).query(
        "1 <= genhlth <= 5 and 1 <= sex <= 2 and 1 <= hlthpln1 <= 2 "
        "and 18 <= age <= 99 and 1 <= educa <= 6 and 1 <= income2 <= 8"
    )
    features = pdf.assign(intercept=1, female=pdf.sex == 2, uninsured=pdf.hlthpln1 == 2)
    terms = ["intercept", "smoker", "female", "uninsured", "age", "educa", "income2"]
    design, labels, beta = (
        features[terms].to_numpy(float),
        (pdf.genhlth >= 4).to_numpy(),
        np.zeros(len(terms)),
    )
    for _ in range(20):
        probability = 1 / (1 + np.exp(-design @ beta))
        beta += np.linalg.solve(
            (design.T * probability * (1 - probability)) @ design,
            design.T @ (labels - probability),
        )
    expected = [
        (term, len(pdf), coefficient, np.exp(coefficient))
        for term, coefficient in zip(terms, beta)
    ]
    assert_same_rows(queries.fit_poor_health_odds(spark, data_dir), expected)


@pytest.mark.parametrize("health", [[], [1], [1, 1, 1], [1, 1, 5, 5]])
def test_poor_health_odds_return_all_terms_without_unique_fit(spark, health):
    common_answers = {"smoke100": 2, "sex": 1, "hlthpln1": 1, "educa": 1, "income2": 1}
    rows = [
        common_answers | {"age": 20 + i, "genhlth": code}
        for i, code in enumerate(health)
    ]
    assert [
        row[1]
        for row in collect_rows(poor_health_odds(make_df(spark, "interviews", rows)))
    ] == [len(health)] * 7


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "many_awkward_dir"])
def test_state_models_match_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    valid_pdf = filter_valid_days(
        read_labelled_interviews(data_dir).query("1 <= income2 <= 8")
    )
    for state, state_pdf in valid_pdf.replace(
        {"physhlth": 88, "menthlth": 88}, 0
    ).groupby("_state"):
        design = state_pdf[["constant", "smoker", "income2", "physhlth"]].to_numpy(
            float
        )
        coefficients, rss, rank, _ = np.linalg.lstsq(design, state_pdf.menthlth)
        tss = state_pdf.menthlth.var(ddof=0) * len(state_pdf)
        fit = (
            [*coefficients, 1 - rss[0] / tss]
            if len(state_pdf) >= 30 and rank == 4 and tss
            else [None] * 5
        )
        expected.append((int(state), len(state_pdf), *fit))
    assert_same_rows(queries.fit_mental_days_by_state(spark, data_dir), expected)


def test_smoker_model_meets_auc_and_calibration_targets_on_holdout_years(
    spark, medium_dir
):
    scored = queries.predict_current_smoker(spark, medium_dir).toPandas()
    assert len(scored) == len(
        read_pandas(medium_dir, "interviews")
        .drop_duplicates()
        .query("survey_year > 2013")
    )
    assert scored.probability.between(0, 1).all()
    labelled = scored.dropna()
    is_smoker = labelled.is_smoker.astype(bool)
    auc = (
        labelled.probability.rank()[is_smoker].mean() - (is_smoker.sum() + 1) / 2
    ) / (~is_smoker).sum()
    assert len(labelled) >= 5_000 and auc >= 0.70
    assert labelled.probability.mean() == pytest.approx(is_smoker.mean(), abs=0.05)


def test_holdout_smoking_labels_do_not_leak_into_probabilities(spark, awkward_dir):
    interviews = read_distinct_interviews(spark, awkward_dir)
    modified_df = interviews.withColumn(
        "smoke100", when(col("survey_year") <= 2013, col("smoke100")).otherwise(2)
    )
    baseline_scores, modified_scores = (
        sorted(score_smokers(df).toPandas().probability)
        for df in (interviews, modified_df)
    )
    assert (
        baseline_scores == pytest.approx(modified_scores)
        and 0 <= baseline_scores[0] < baseline_scores[-1] <= 1
    )


@pytest.mark.parametrize(
    "early",
    [
        [],
        [{"smoke100": 2}],
        [{"smoke100": 1, "smokday2": 1, "sex": sex} for sex in (1, 2)],
    ],
)
def test_smoker_scoring_handles_minimal_training_data(spark, early):
    rows = [row | {"survey_year": 2011} for row in early] + [
        {"survey_year": 2014, "age": 7}
    ]
    assert (
        0 <= score_smokers(make_df(spark, "interviews", rows)).first().probability <= 1
    )


def test_income_imputation_beats_median_baseline_on_holdout(spark, medium_dir):
    pdf = queries.impute_missing_income(spark, medium_dir).toPandas()
    has_income = pdf.income2.between(1, 8)
    assert len(pdf) == len(read_pandas(medium_dir, "demographic").drop_duplicates())
    assert (pdf.withheld == (pdf.seqno % 5 == 0)).all() and (
        pdf.imputed == ~has_income
    ).all()
    assert pdf.predicted_income2.between(1, 8).all()
    assert (
        pdf.filled_income2 == pdf.income2.where(has_income, pdf.predicted_income2)
    ).all()
    holdout = pdf[has_income & pdf.withheld]
    median = pdf.income2[has_income & ~pdf.withheld].median()
    assert len(holdout) >= 1_000
    assert (holdout.predicted_income2 - holdout.income2).abs().mean() <= 0.8 * (
        holdout.income2 - median
    ).abs().mean()


def test_holdout_incomes_do_not_leak_into_predictions(spark, awkward_dir):
    original_df = read_table(spark, awkward_dir, "demographic")
    modified_df = original_df.withColumn(
        "income2", when(col("seqno") % 5 == 0, 8).otherwise(col("income2"))
    )
    assert_same_rows(
        *(
            impute_income(df).select("seqno", "_state", "predicted_income2")
            for df in (original_df, modified_df)
        )
    )


@pytest.mark.parametrize("incomes, predicted", [([None], 5), ([3], 3), ([3, 3, 77], 3)])
def test_income_imputation_handles_minimal_training_data(spark, incomes, predicted):
    rows = [
        {"seqno": 1, "_state": state, "income2": income}
        for state, income in enumerate(incomes)
    ]
    assert set(
        impute_income(make_df(spark, "demographic", rows)).toPandas().predicted_income2
    ) == {predicted}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_segments_are_compact_converged_and_deterministic(
    spark, request, setting, tables
):
    data_dir = request.getfixturevalue(tables)
    pdf = queries.cluster_health_profiles(spark, data_dir).toPandas()
    valid_pdf = filter_valid_days(
        read_pandas(data_dir, "health_status")
        .drop_duplicates()
        .query("1 <= genhlth <= 5")
    )
    assert_same_rows(
        pdf.drop(columns="segment").itertuples(index=False),
        valid_pdf.astype(int).itertuples(index=False),
    )
    assert (
        set(pdf.segment) == set(range(5))
        and (pdf.groupby(HEALTH_ANSWERS).segment.nunique() == 1).all()
    )

    points = pdf[HEALTH_ANSWERS].replace(88, 0)
    points = (points - points.mean()) / points.std(ddof=0)
    distances = (
        (points.to_numpy()[:, None] - points.groupby(pdf.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.4 * (points**2).to_numpy().sum()
    )
    setting("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        queries.cluster_health_profiles(spark, data_dir), pdf.itertuples(index=False)
    )


@pytest.mark.parametrize("points", [0, 1, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, points):
    rows = [
        (seqno, 48, 3, 88, 1 + point)
        for point in range(points)
        for seqno in range(1 if point else 500)
    ]
    assert set(
        segment_health(make_df(spark, "health_status", rows)).toPandas().segment
    ) == set(range(min(points, 5)))


def test_pooling_follows_rubins_rules(spark):
    counts = [
        (48, "m", 0, 10, 50),
        (48, "m", 1, 20, 100),
        (48, "m", 2, 30, 100),
        (48, "m", 3, 40, 100),
    ]
    estimates = make_df(
        spark,
        "_state long, measure string, imputation int, yes long, rows long",
        counts,
    )
    pooled = pool_estimates(estimates, 3).first()
    within = (0.16 + 0.21 + 0.24) / 300
    between = 0.01 * 4 / 3
    assert pooled[2:8] == pytest.approx(
        (100, 50, 0.2, 0.3, (within + between) ** 0.5, between / (within + between))
    )
    assert pooled.ci_low == 0 and pooled.ci_high > 0.3 + 3 * pooled.standard_error


def test_imputation_corrects_nonresponse_bias(spark):
    """Smoking correlates with low education in this data, and that group has a high refusal rate in state 48."""
    rng, num_rows = np.random.default_rng(2), 12_000
    state = rng.choice([48, 25], num_rows)
    educa = rng.choice([2, 6], num_rows)
    is_smoker = rng.random(num_rows) < np.where(educa == 2, 0.7, 0.1)
    is_refusal = (state == 48) & (educa == 2) & (rng.random(num_rows) < 0.5)
    answers = {
        "_state": state,
        "educa": educa,
        "smoke100": np.where(is_refusal, 9, np.where(is_smoker, 1, 2)),
        "smokday2": 1,
    }
    synthetic_rows = pd.DataFrame(
        {"seqno": range(num_rows), "survey_year": 2011, **answers}
    ).to_dict("records")
    interviews = make_df(spark, "interviews", synthetic_rows)

    estimates = (
        imputed_state_estimates(interviews)
        .where("measure = 'current_smoker'")
        .orderBy("_state")
    )
    complete, incomplete = estimates.collect()
    true_share = is_smoker[state == 48].mean()
    assert (
        incomplete.imputed_rows == is_refusal.sum()
        and incomplete.observed_share < true_share - 0.08
    )
    assert (
        incomplete.ci_low < true_share < incomplete.ci_high
        and incomplete.pooled_share == pytest.approx(true_share, abs=0.02)
    )
    assert (
        incomplete.standard_error > complete.standard_error
        and complete.nonresponse_variance_share == 0
    )
    assert complete.pooled_share == pytest.approx(is_smoker[state == 25].mean())
    repartitioned = imputed_state_estimates(interviews.repartition(3))
    assert_same_rows(
        repartitioned.where("measure = 'current_smoker'"), [complete, incomplete]
    )
    reseeded = (
        imputed_state_estimates(interviews, seed=1)
        .where("measure = 'current_smoker' AND _state = 48")
        .first()
    )
    assert (
        incomplete.pooled_share
        != reseeded.pooled_share
        == pytest.approx(true_share, abs=0.02)
    )


def test_known_ever_smokers_are_never_imputed_as_never_smokers(spark):
    answers = [(2, None)] * 4 + [(1, 1), (1, 3), (1, 9), (1, None)]
    rows = [
        {
            "seqno": seqno,
            "_state": 48,
            "survey_year": 2011,
            "smoke100": ever_smoked,
            "smokday2": frequency,
        }
        for seqno, (ever_smoked, frequency) in enumerate(answers * 500)
    ]
    estimates = imputed_state_estimates(make_df(spark, "interviews", rows))
    shares = dict(estimates.select("measure", "pooled_share").collect())
    assert shares["current_smoker"] + shares["former_smoker"] == pytest.approx(0.5)
    assert (
        shares["current_smoker"] == pytest.approx(0.25, abs=0.02)
        and shares["poor_health"] is None
    )


def test_income_model_fits_per_state_effects_up_to_cardinality_limit(
    spark, monkeypatch
):
    rows = [
        {"seqno": n, "_state": state, "income2": 1 + state % 2 * 7}
        for state in range(300)
        for n in range(1, 5)
    ]
    demographic = make_df(spark, "demographic", rows)
    assert impute_income(demographic).where("predicted_income2 != income2").isEmpty()
    monkeypatch.setattr(factors, "MOST_LEVELS", 299)
    with pytest.raises(ValueError, match="_state"):
        impute_income(demographic)


def test_only_equal_scores_share_a_rank(spark):
    scores = [
        (n, 48, 2011, score)
        for n, score in enumerate([1.001, 1.002, 1.002, 0.0, 0.0, 7.5])
    ]
    df = make_df(
        spark,
        "seqno long, _state long, survey_year long, implausibility double",
        scores,
    )
    ranks = plausibility.rank_by_implausibility(df).select("rank", "seqno")
    assert collect_rows(ranks) == [(1, 5), (2, 1), (2, 2), (4, 0), (5, 3), (5, 4)]


def test_imputation_covers_every_state_in_edge_case_data(spark, awkward_dir):
    estimates = queries.multiply_imputed_state_estimates(spark, awkward_dir).toPandas()
    state_counts = (
        read_pandas(awkward_dir, "interviews")
        .drop_duplicates()
        .groupby("_state")
        .size()
    )
    assert list(estimates.row_count) == list(state_counts[estimates._state]) and len(
        estimates
    ) == 6 * len(state_counts)
    assert estimates.eval("0 <= ci_low <= pooled_share <= ci_high <= 1").all()
