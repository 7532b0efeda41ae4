"""Tests for the cleansing job's output tables, snapshots and custom rules."""

import re
from pathlib import Path

import pytest

from tallyfield.functions.recodes import zero_codes
from tallyfield.plans.cleansing.job import run_cleansing, run_trial
from tallyfield.plans.cleansing.rules import METRIC_HEIGHT_RULES, cleanse
from tallyfield.schema import DEMOGRAPHIC
from tallyfield.sources.snapshots import read_snapshot
from tallyfield.sources.tables import register_input_table, read_table
from tests.comparing import assert_same_rows
from tests.inputs import make_df


@pytest.fixture
def source(warehouse, awkward_dir) -> str:
    return register_input_table(warehouse.modelled, awkward_dir, DEMOGRAPHIC.name)


def test_snapshots_contain_input_and_output_rows(spark, warehouse, source, tmp_path):
    run = run_cleansing(warehouse.modelled, DEMOGRAPHIC, source, str(tmp_path))
    assert run.table.schema == DEMOGRAPHIC.schema
    assert re.match(r"\d{4}(_\d\d){5}", Path(run.input_snapshot).parent.name)
    assert spark.read.text(run.input_snapshot).count() == spark.table(source).count()
    assert_same_rows(
        read_snapshot(spark, run.input_snapshot, DEMOGRAPHIC.schema),
        spark.table(source),
    )
    assert_same_rows(
        read_snapshot(spark, run.output_snapshot, DEMOGRAPHIC.schema), run.table
    )


def test_rerun_overwrites_table_and_keeps_earlier_snapshots(
    spark, warehouse, source, tmp_path
):
    first = run_cleansing(warehouse.modelled, DEMOGRAPHIC, source, str(tmp_path))
    second = run_cleansing(
        warehouse.modelled,
        DEMOGRAPHIC,
        f"SELECT * FROM {source} WHERE _state = 9",
        str(tmp_path),
    )
    assert second.table.count() == 1
    assert spark.read.text(first.output_snapshot).count() == spark.table(source).count()


def test_trial_run_does_not_modify_full_table(spark, warehouse, source, tmp_path):
    run_cleansing(warehouse.modelled, DEMOGRAPHIC, source, str(tmp_path))
    for _ in range(2):
        trial = run_trial(
            warehouse.modelled, DEMOGRAPHIC, source, str(tmp_path), sample_size=7
        )
    assert trial.table.count() == 7
    assert_same_rows(
        cleanse(
            read_snapshot(spark, trial.input_snapshot, DEMOGRAPHIC.schema), DEMOGRAPHIC
        ),
        trial.table,
    )
    assert (
        warehouse.modelled.read(DEMOGRAPHIC.cleansed_name).count()
        == spark.table(source).count()
    )


def test_custom_rules_apply_before_standard_rules(spark, warehouse, tmp_path):
    df = make_df(
        spark,
        DEMOGRAPHIC.name,
        [{"weight2": 9001, "height3": 9170}, {"weight2": 9085, "height3": 505}],
    )
    custom_rules = {**METRIC_HEIGHT_RULES, "weight2": [zero_codes([9001])]}
    trial = run_trial(
        warehouse.modelled, DEMOGRAPHIC, df, str(tmp_path), own_rules=custom_rules
    )
    assert_same_rows(
        trial.table.select("sex", "weight2", "height3"), [(0, 0, 66), (0, 187, 65)]
    )
