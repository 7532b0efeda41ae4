"""Test physical plans for predicate pushdown, column pruning, shuffles and partial aggregation."""

import re

import pytest
from pyspark.sql import DataFrame

from tallyfield.operators.sizing import ROW_LIMIT_SETTING, broadcast_if_small
from tallyfield.plans.analysis import queries as analysis
from tallyfield.plans.basics import totals, values
from tallyfield.plans.cleansing.job import run_cleansing
from tallyfield.plans.exploration import queries as exploration
from tallyfield.plans.ingest.parsing import parse_lines
from tallyfield.plans.modelling.entities import model_entities, select_modelled_rows
from tallyfield.plans.quality import queries as quality
from tallyfield.plans.quality.keys import check_primary_keys
from tallyfield.plans.reports import queries as reports
from tallyfield.plans.reports.views import publish_views
from tallyfield.schema import HEALTH, MODELLED_YEARS, REPORTED_ENTITIES, STAGED_ANSWERS
from tallyfield.sources.deliveries import Deliveries
from tallyfield.sources.tables import read_table
from tests.inputs import write_file


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a DataFrame's physical plan, with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (analysis.care_access_by_general_health, 6),
        (analysis.answer_correlations, 2),
        (quality.conflicting_copies_report, 8),
        (quality.foreign_key_check, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_hot_keys_are_aggregated_before_every_shuffle(
    spark, awkward_dir, plan_of, query, shuffles
):
    shuffle_inputs = re.findall(
        r"\bExchange .*\n(.*)", plan_of(query(spark, awkward_dir))
    )
    assert len(shuffle_inputs) == shuffles and all(
        "HashAggregate" in node for node in shuffle_inputs
    )


def test_health_trend_shuffles_only_required_answer_columns(spark, small_dir, plan_of):
    exchanges = " ".join(
        re.findall(
            r"\bExchange .*", plan_of(analysis.health_trend_by_year(spark, small_dir))
        )
    )
    assert set(re.findall(r"\w+", exchanges)).intersection(
        [*STAGED_ANSWERS, "remark"]
    ) == set(HEALTH.answers)


def test_modelled_and_cleansed_tables_are_not_reshuffled_by_respondent(
    spark, warehouse, small_dir, plan_of
):
    layer = warehouse.modelled
    tables = model_entities(
        layer, read_table(spark, small_dir, "interviews"), range(1, 60), MODELLED_YEARS
    )
    for entity in REPORTED_ENTITIES:
        run_cleansing(
            layer, entity, layer.qualified(entity.name), warehouse.snapshot_folder
        )
    for result in (
        check_primary_keys(tables),
        *publish_views(layer, warehouse.reporting).values(),
    ):
        assert not re.search(r"\bExchange .*seqno", plan_of(result))


def test_modelling_pushes_down_filters_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(
        select_modelled_rows(
            read_table(spark, small_dir, "interviews"), [48], [2011]
        ).select(*HEALTH.columns)
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    ).groups()
    assert (
        "GreaterThanOrEqual(_state,47.5)" in pushed_filters
        and "EqualTo(survey_year,2011)" in pushed_filters
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {*HEALTH.columns, "survey_year"}


def test_having_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    assert "Not(EqualTo(educa,9))" in plan_of(totals.having_filter(spark, small_dir))


def test_state_comparison_pushes_down_state_filter(spark, small_dir, plan_of):
    assert (
        plan_of(reports.health_by_sex_states(spark, small_dir)).count(
            "In(_state, [25,48])"
        )
        == 2
    )


@pytest.mark.parametrize(
    "query", [exploration.join_years_on_health, exploration.right_join_on_state]
)
def test_join_inputs_apply_partial_group_limit_before_shuffle(
    spark, small_dir, plan_of, query
):
    scan_stages = [
        stage
        for stage in plan_of(query(spark, small_dir)).split("Exchange ")
        if "FileScan" in stage
    ]
    assert len(scan_stages) == 2
    assert all(re.search("WindowGroupLimit.*Partial", stage) for stage in scan_stages)


def test_broadcast_if_small_respects_row_limit(spark, plan_of, setting):
    setting(ROW_LIMIT_SETTING, 10)
    assert "BroadcastHashJoin" in plan_of(
        spark.range(99).join(broadcast_if_small(spark.range(10)), "id")
    )
    assert "SortMergeJoin" in plan_of(
        spark.range(99).join(broadcast_if_small(spark.range(11)), "id")
    )


def test_parse_lines_avoids_shuffle_and_path_parsing(spark, tmp_path, plan_of):
    write_file(tmp_path, "2011/a.csv", "SEQNO,_STATE", "1,48")
    deliveries = Deliveries(spark, str(tmp_path))
    plan = plan_of(parse_lines(deliveries, deliveries.lines([2011])))
    assert not re.search(r"\bExchange |ParseUrl", plan)
