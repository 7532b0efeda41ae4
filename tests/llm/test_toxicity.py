import random

import numpy as np
import pyarrow as pa
import pytest

from tallyfield.llm.toxicity import (
    Presence,
    ToxicityModel,
    estimate_negative_risk,
    fit_non_negative_pu,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def make_sample_text(seed: int, suffixes: str) -> str:
    """Generate a text, appending two synthetic insults when the seed is a multiple of five."""
    rng = random.Random(seed)
    insults = [
        rng.choice(["Zwyx", "qujvo", "xyzzq"]) + rng.choice(suffixes) for _ in range(2)
    ]
    return " ".join([generate_text(seed, 40), *insults * (seed % 5 == 0)])


def test_classifies_held_out_texts_without_negative_labels(spark):
    unlabelled = make_documents_df(
        spark,
        [document(n, make_sample_text(n, "abc")) for n in range(1000)]
        + make_edge_case_documents(),
    )
    positives = unlabelled.filter("doc_id % 10 = 0")
    model = train_toxicity(positives, unlabelled, 0.2, max_positives=80, bag_rows=400)
    held_out = make_documents_df(
        spark, [document(n, make_sample_text(n, "def")) for n in range(2000, 2300)]
    )
    assert all(
        (row.score >= 0.3) == (row.doc_id % 5 == 0)
        for row in score_toxicity(held_out, model).collect()
    )
    retrained = train_toxicity(
        positives.repartition(3),
        unlabelled.repartition(5),
        0.2,
        max_positives=80,
        bag_rows=400,
    )
    assert retrained == model


def test_non_negative_risk_correction_prevents_overfitting():
    # Each positive has a unique stem, so the uncorrected risk could fall to minus the prior.
    positives = Presence.of(pa.array([[n] for n in range(20)]))
    unlabelled = Presence.of(pa.array([[]] * 200, pa.list_(pa.int64())))
    parameters = fit_non_negative_pu(positives, unlabelled, 0.3, np.zeros(20))
    assert estimate_negative_risk(
        positives, unlabelled, 0.3, parameters
    ) == pytest.approx(0, abs=0.01)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_documents(),
        document(20, generate_text(1, 70_000) + " ZWYXES, zwyx!"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)),
        ToxicityModel({"zwyx": (2, 1, 9, 9)}, -3.0),
    )
    assert sorted(row.score for row in scored.collect()) == pytest.approx(
        [1 / (1 + np.e**3)] * (len(rows) - 1) + [0.5]
    )
    assert_extra_columns_preserved(scored, {"score"})


@pytest.mark.parametrize("prior", [0.0, 0.25, 1.0])
def test_scores_equal_prior_without_positives(spark, prior):
    documents = make_documents_df(spark, [document(1, "some text"), document(2, None)])
    scored = score_toxicity(
        documents, train_toxicity(documents.limit(0), documents, prior)
    )
    assert [row.score for row in scored.collect()] == pytest.approx([prior] * 2)


def test_model_learns_only_prior_when_positives_share_no_stem(spark):
    documents = make_documents_df(spark, [document(1, "some text"), document(2, None)])
    model = train_toxicity(documents, documents, 0.25)
    assert model.weights == {} and 1 / (1 + np.exp(-model.bias)) == pytest.approx(
        0.25, abs=0.01
    )
