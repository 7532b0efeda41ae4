"""Tests that check queries on small synthetic datasets against hand-calculated results."""

from tallyfield.plans.basics.rows import top_k
from tallyfield.plans.basics.values import weight_to_pounds
from tallyfield.plans.estimation.queries import raked_poor_health_by_state
from tallyfield.plans.quality.discovery import infer_table_relationships
from tests.comparing import assert_same_rows, collect_rows
from tests.inputs import make_df, write_table


def test_kilogram_weights_are_converted_and_sorted_in_pounds(spark, tmp_path):
    weights = [14, 9001, None, 7777, 9085, 150, 0]
    write_table(
        tmp_path,
        "demographic",
        [{"seqno": 1, "_state": 48, "weight2": weight} for weight in weights],
    )
    assert collect_rows(top_k(spark, str(tmp_path)).select("weight2")) == [
        (9001,),
        (14,),
        (150,),
        (9085,),
    ]
    converted_df = weight_to_pounds(spark, str(tmp_path)).select("weight2", "recoded")
    assert_same_rows(converted_df, zip(weights, [14, 2, None, 7777, 187, 150, 0]))


def test_raking_adjusts_poor_health_rate_for_sex_distribution(spark, tmp_path):
    """All men and no women are in poor health. One state is three quarters men, the other one quarter."""
    respondents = [(48, 1)] * 300 + [(48, 2)] * 100 + [(25, 1)] * 100 + [(25, 2)] * 300
    rows = [
        {
            "seqno": seqno,
            "_state": state,
            "sex": sex,
            "educa": 4,
            "income2": 5,
            "genhlth": 5 if sex == 1 else 1,
        }
        for seqno, (state, sex) in enumerate(respondents)
    ]
    for table in ("demographic", "health_status"):
        write_table(tmp_path, table, rows)
    expected = [(48, 400, 0.75, 0.5, 300.0), (25, 400, 0.25, 0.5, 300.0)]
    assert_same_rows(raked_poor_health_by_state(spark, str(tmp_path)), expected)


def test_relationship_inference_matches_values_only_within_same_state(spark):
    people_df = make_df(
        spark, "seqno long, _state long", [(1, 48), (1, 48), (2, 48), (3, 25)]
    )
    calls_df = make_df(
        spark,
        "seqno long, _state long, day long",
        [(1, 48, 8), (1, 48, 9), (2, 48, None), (3, 48, 9)],
    )
    expected = [
        ("calls.day", "people.seqno", 2, 3, 0, 0, "none"),
        ("calls.seqno", "people.seqno", 3, 3, 2, 3, "many_to_one"),
    ]
    assert_same_rows(
        infer_table_relationships({"people": people_df, "calls": calls_df}), expected
    )
