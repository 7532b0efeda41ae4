"""Test report sort order and the lifecycle of published views."""

from collections import Counter
from pathlib import Path

import pytest

from tallyfield.plans.basics.rows import order_by
from tallyfield.plans.exploration import queries as exploration
from tallyfield.plans.reports import queries as reports
from tallyfield.plans.reports import views
from tallyfield.plans.reports.inputs import write_report_inputs
from tallyfield.schema import DEMOGRAPHIC, HEALTH, TOBACCO
from tallyfield.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.inputs import make_df

SORT_COLUMNS_BY_REPORT = {
    reports.smoking_by_general_health: ["_state", "genhlth"],
    reports.smoking_by_physical_health: ["_state", "physhlth"],
    reports.smoking_by_mental_health: ["_state", "menthlth"],
    reports.smoking_by_education: ["_state", "educa"],
    reports.smoking_spread_by_education: [
        "_state",
        "standard_deviation_smokday2",
        "educa",
    ],
    reports.smoking_by_children: ["_state", "average_smokday2", "children"],
    reports.income_health_married: ["_state", "income2"],
    order_by: ["genhlth"],
}
EXPLORATION_QUERIES = [
    exploration.explore_state,
    exploration.explore_attempts,
    exploration.explore_flu_shot,
    exploration.explore_seatbelt,
]


@pytest.mark.parametrize(
    "query", SORT_COLUMNS_BY_REPORT, ids=lambda query: query.__name__
)
def test_report_is_sorted_with_nulls_first(spark, awkward_dir, query):
    rows = query(spark, awkward_dir).collect()
    sort_keys = [
        [
            (row[column] is not None, row[column])
            for column in SORT_COLUMNS_BY_REPORT[query]
        ]
        for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_divorced_report_sorts_by_unselected_general_health_column(spark):
    demographic = [
        {"seqno": seqno, "_state": 48, "marital": 2, "income2": seqno}
        for seqno in (1, 2, 3)
    ]
    health = [(1, 48, 9, 0, 10), (2, 48, 1, 0, 30), (3, 48, 5, 0, 20)]
    tables = {
        DEMOGRAPHIC: make_df(spark, DEMOGRAPHIC.name, demographic),
        HEALTH: make_df(spark, HEALTH.name, health),
    }
    report = views.run_report(views.VIEWS["income_mental_divorced"], tables)
    assert collect_rows(report) == [(48, 2, 30), (48, 3, 20), (48, 1, 10)]


def test_views_reflect_replaced_table_and_can_be_republished(spark, warehouse):
    def write_entity(entity, code: int) -> None:
        row = (1, 48, *[code] * len(entity.answers))
        write_report_inputs(
            warehouse.modelled, {entity: make_df(spark, entity.name, [row])}
        )

    for entity in (DEMOGRAPHIC, HEALTH, TOBACCO):
        write_entity(entity, 1)
    for _ in range(2):
        views.publish_views(warehouse.modelled, warehouse.reporting)
    assert (
        spark.sql(f"SHOW VIEWS IN {warehouse.reporting.name}")
        .filter("NOT isTemporary")
        .count()
        == 8
    )
    assert_same_rows(
        warehouse.reporting.read("smoking_by_general_health"), [(48, 1, 1.0)]
    )
    write_entity(TOBACCO, 3)
    assert_same_rows(
        warehouse.reporting.read("smoking_by_general_health"), [(48, 1, 3.0)]
    )
    assert_same_rows(warehouse.reporting.read("smoking_in_men"), [(48, 3.0)])


def test_report_publishes_to_existing_warehouse_without_copying_data(
    spark, warehouse, setting
):
    tables = {
        entity: make_df(spark, entity.name, [(1, 48, *[1] * 8)])
        for entity in (DEMOGRAPHIC, HEALTH)
    }
    write_report_inputs(warehouse.modelled, tables)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = {
        *checkpoint_dir.glob("warehouse-*"),
        *Path(warehouse.root).rglob("*.parquet"),
    }
    setting("spark.sql.shuffle.partitions", 37)
    assert_same_rows(reports.income_health_married(spark, warehouse), [(48, 1, 1)])
    assert {
        *checkpoint_dir.glob("warehouse-*"),
        *Path(warehouse.root).rglob("*.parquet"),
    } == paths_before
    view = warehouse.reporting.qualified("income_health_married")
    assert "(37," not in spark.sql(f"SHOW CREATE TABLE {view}").first()[0]


def test_preview_returns_up_to_fifty_source_rows_per_year(spark, awkward_dir):
    staged = collect_rows(read_table(spark, awkward_dir, "interviews"))
    preview = collect_rows(exploration.preview_staged_years(spark, awkward_dir))
    assert Counter(preview) <= Counter(staged)
    staged_per_year, preview_per_year = (
        Counter(row[2] for row in rows) for rows in (staged, preview)
    )
    assert preview_per_year == {
        year: min(count, 50) for year, count in staged_per_year.items()
    }
