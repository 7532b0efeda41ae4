"""Test the modelling jobs' output tables, idempotency and failure recovery."""

from datetime import datetime, timezone

import pytest

from tallyfield.plans.modelling import corrections, entities, history
from tallyfield.plans.modelling.key_repair import repair_keys
from tallyfield.plans.quality.keys import check_foreign_keys, check_primary_keys
from tallyfield.schema import ANSWER_ENTITIES, DEMOGRAPHIC, ENTITIES, HEALTH
from tallyfield.sources.tables import read_entities
from tests.comparing import assert_same_rows
from tests.inputs import make_df


def make_interview(seqno: int, state: int = 48, year: int = 2011, **answers) -> dict:
    return {"seqno": seqno, "_state": state, "survey_year": year, **answers}


def make_message(
    message_id: int, seqno: int, day: int | None, genhlth: int | None
) -> dict:
    recorded_at = day and datetime(2012, 1, day, tzinfo=timezone.utc)
    return make_interview(
        seqno, genhlth=genhlth, message_id=message_id, recorded_at=recorded_at
    )


def test_modelling_writes_five_tables_and_overwrites_on_rerun(spark, warehouse):
    layer = warehouse.modelled
    rows = [make_interview(1, weight2=150.5), make_interview(1, weight2=151, genhlth=1)]
    rows += [make_interview(1, 25), make_interview(2, year=2014)]
    interviews = make_df(spark, "interviews", rows)
    entities.model_entities(layer, interviews, [48, 25], [2011, 2014])
    entities.model_entities(layer, interviews, [48], [2011])
    assert [layer.read(entity.name).schema for entity in ENTITIES] == [
        entity.schema for entity in ENTITIES
    ]
    report = layer.read(entities.KEY_REPORT_TABLE).select(
        "entity", "_state", "row_count", "key_count"
    )
    assert_same_rows(
        report,
        [(entity.name, 48, 2 if entity == HEALTH else 1, 1) for entity in ENTITIES],
    )


def test_rebuild_restores_dropped_table(spark, warehouse):
    upstream = {
        HEALTH: make_df(spark, HEALTH.name, [(1, 48, None), (1, 48, None), (1, 48, 0)])
    }
    warehouse.modelled.create(HEALTH.name, upstream[HEALTH])
    warehouse.modelled.drop(HEALTH.name)
    report = entities.rebuild_deduplicated(warehouse.modelled, upstream)
    assert_same_rows(report, [(HEALTH.name, 48, 3, 2, 1, False)])
    assert warehouse.modelled.read(HEALTH.name).schema == HEALTH.schema


def test_key_repair_keeps_most_complete_record_and_quarantines_orphans(
    spark, warehouse
):
    health = [
        (1, 48, 1, None, None),
        (1, 48, 4, 88, None),
        (1, 48, 4, 88, None),
        (1, 25, 2, 3, 4),
    ]
    tables = {
        DEMOGRAPHIC: make_df(spark, DEMOGRAPHIC.name, [(1, 48), (1, 48, 2)]),
        HEALTH: make_df(spark, HEALTH.name, health),
    }
    for _ in range(2):
        repair_keys(warehouse.modelled, tables)
    assert_same_rows(
        warehouse.modelled.read("health_status_keyed"), [(1, 48, 4, 88, None)]
    )
    assert_same_rows(
        warehouse.modelled.read("health_status_orphans"), [(1, 25, 2, 3, 4)]
    )


def test_primary_and_foreign_key_checks_pass_after_repair(
    spark, warehouse, awkward_dir
):
    repair_keys(warehouse.modelled, read_entities(spark, awkward_dir, ANSWER_ENTITIES))
    repaired = {
        entity: warehouse.modelled.read(f"{entity.name}_keyed")
        for entity in ANSWER_ENTITIES
    }
    assert_same_rows(
        check_primary_keys(repaired).select("is_unique").distinct(), [(True,)]
    )
    assert_same_rows(
        check_foreign_keys(repaired).select("passed").distinct(), [(True,)]
    )


def test_year_union_raises_on_row_count_mismatch(spark, warehouse, monkeypatch):
    interviews = make_df(
        spark, "interviews", [make_interview(1), make_interview(2, year=2012)]
    )
    monkeypatch.setattr(
        entities, "unite_years", lambda df: df.filter("survey_year = 2011")
    )
    with pytest.raises(entities.RowCountMismatch, match="2012"):
        entities.write_unioned_years(warehouse.modelled, interviews)


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_feed_merge_is_order_independent_and_idempotent(spark, warehouse, order):
    initial_rows = [
        make_interview(1, genhlth=1),
        make_interview(1, genhlth=2),
        make_interview(2, genhlth=1),
        make_interview(2, genhlth=2),
    ]
    feeds = [
        [
            make_message(10, 1, 5, None),
            make_message(11, 3, 1, 3),
            make_message(11, 3, 1, 3),
        ],
        [
            make_message(12, 1, 4, 4),
            make_message(13, 3, 1, 5),
            make_message(14, 3, None, 1),
        ],
    ]
    corrections.write_merge_target(
        warehouse.modelled, "health", make_df(spark, "interviews", initial_rows), HEALTH
    )
    for feed_index in order:
        merged = corrections.merge_feed(
            warehouse.modelled,
            "health",
            make_df(spark, "interview_feed", feeds[feed_index]),
        )
    assert_same_rows(
        merged.select("seqno", "genhlth", "message_id", "origin"),
        [
            (1, None, 10, "updated"),
            (2, 1, None, "kept"),
            (2, 2, None, "kept"),
            (3, 5, 13, "inserted"),
        ],
    )


def test_late_arriving_message_turns_no_op_update_into_new_version(spark, warehouse):
    on_time_df = make_df(
        spark,
        "interview_feed",
        [
            make_message(10, 1, 1, 2),
            make_message(11, 1, 9, 2),
            make_message(12, 2, None, None),
        ],
    )
    late_df = make_df(spark, "interview_feed", [make_message(13, 1, 5, 4)])
    assert history.merge_into_history(warehouse.modelled, on_time_df).count() == 2
    for batch_df in (late_df, on_time_df):
        versions = history.merge_into_history(warehouse.modelled, batch_df)
    assert_same_rows(
        versions.select("message_id", "version_no", "is_current", "changed_questions"),
        [
            (10, 1, False, None),
            (13, 2, False, "genhlth"),
            (11, 3, True, "genhlth"),
            (12, 1, True, None),
        ],
    )
    snapshot_df = history.as_of(versions, datetime(2012, 1, 5, tzinfo=timezone.utc))
    assert_same_rows(snapshot_df.select("seqno", "genhlth"), [(1, 4), (2, None)])
