"""End-to-end tests for workflow reruns, failures and restarts."""

from pathlib import Path

import pytest

from tallyfield.plans.workflows import refresh
from tallyfield.plans.workflows.detected_reports import build_detected_reports
from tallyfield.plans.workflows.state_reports import (
    FOREIGN_KEY_REPORT_TABLE,
    build_state_reports,
)
from tallyfield.schema import ANSWER_ENTITIES, HEALTH, TOBACCO
from tests.comparing import assert_same_rows
from tests.inputs import write_file


@pytest.fixture
def folder(tmp_path) -> str:
    write_file(
        tmp_path,
        "2011/a.csv",
        "SEQNO,_STATE,GENHLTH",
        "1,25,1",
        "1,25,1",
        "1,25,",
        "1,48,4",
    )
    return str(tmp_path)


def run(warehouse, folder: str, state: int = 25, **options) -> refresh.Refresh:
    return refresh.refresh_state(
        warehouse, folder, state, [2011], [HEALTH, TOBACCO], **options
    )


def test_restart_after_failure_runs_only_incomplete_steps(
    warehouse, folder, monkeypatch
):
    original_model_entity = refresh.model_entity

    def fail_for_health(layer, df, entity, *args):
        if entity == HEALTH:
            raise OSError("stopped")
        return original_model_entity(layer, df, entity, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "model_entity", fail_for_health)
        run(warehouse, folder)
    assert not warehouse.modelled.names(f"{HEALTH.cleansed_name}*")

    restart_result = run(warehouse, folder)
    assert (
        restart_result.built == ["health_status_of_25", "health_status_cleansed_of_25"]
        and not restart_result.years_loaded
    )
    assert_same_rows(
        restart_result.cleansed[HEALTH], [(1, 25, 1, 0, 0), (1, 25, 0, 0, 0)]
    )
    assert run(warehouse, folder).built == []


def test_changed_files_or_arguments_trigger_rebuild(warehouse, folder):
    run(warehouse, folder)
    other_state_result = run(warehouse, folder, state=48)
    assert len(other_state_result.built) == 4 and not other_state_result.years_loaded
    write_file(folder, "2011/late.csv", "SEQNO,_STATE", "2,48")
    assert_same_rows(
        run(warehouse, folder, state=48).cleansed[HEALTH].select("seqno"), [(1,), (2,)]
    )
    rebuild_result = run(warehouse, folder, state=48, rebuild=True)
    assert len(rebuild_result.built) == 4 and rebuild_result.years_loaded == [2011]


def test_late_file_reloads_only_its_year_and_preserves_other_states(warehouse, folder):
    write_file(folder, "2013/a.csv", "SEQNO,_STATE,GENHLTH", "7,48,2")
    refresh.refresh_state(warehouse, folder, 25, [2011, 2013], [HEALTH])
    root = Path(warehouse.root)
    unaffected_files = [
        *root.glob("staging/*/survey_year=2011/*.parquet"),
        *root.glob("modelled/*_of_25/*.parquet"),
    ]
    write_file(folder, "2013/_late.csv", "SEQNO,_STATE,GENHLTH", "8,48,6", "8,25,5")
    refresh.refresh_state(warehouse, folder, 48, [2011, 2013], [HEALTH])

    assert len(unaffected_files) >= 3 and all(
        file.exists() for file in unaffected_files
    )
    assert_same_rows(
        warehouse.staging.read(refresh.RUNS_TABLE),
        [(25, [2011, 2013], 1), (48, [2013], 2)],
    )
    assert_same_rows(
        warehouse.reporting.read("compare_health").select("state", "genhlth"),
        [(25.0, 0.5), (48.0, 4.0)],
    )


def test_detected_reports_handle_extra_string_columns_and_renamed_column(
    warehouse, tmp_path
):
    write_file(
        tmp_path,
        "2012/a.csv",
        "SEQNO,_STATE,SITE,EMPLOY,GENHLTH,SMOKDAY2",
        '1,48,"North, 2",4,2,3',
    )
    write_file(
        tmp_path,
        "2013/_b.csv",
        "SEQNO,_STATE,SITE,EMPLOY1,EMPLOY,GENHLTH",
        "2,48,South,4.0,1,2",
    )
    for _ in range(2):
        reports_df = build_detected_reports(warehouse, str(tmp_path), [2012, 2013])
        assert_same_rows(
            reports_df,
            [("general_health", 48, 2, 2, 1.5), ("employment", 48, 4, 2, 1.5)],
        )


def test_modelling_is_skipped_when_load_fails(warehouse, folder):
    with pytest.raises(FileNotFoundError):
        refresh.refresh_state(warehouse, folder, 25, [2011, 2012])
    assert not warehouse.modelled.has(HEALTH.name)


def test_workflow_continues_after_failed_key_check_and_is_idempotent(warehouse, folder):
    for _ in range(2):
        overview_df = build_state_reports(warehouse, folder, [48, 25], [2011])
        expected = [(25, 1, False, 0.5), (48, 1, True, 4.0)]
        assert_same_rows(
            overview_df.select("_state", "respondents", "keys_unique", "genhlth"),
            expected,
        )
    assert all(
        warehouse.modelled.has(entity.cleansed_name) for entity in ANSWER_ENTITIES
    )
    assert (
        warehouse.modelled.read(FOREIGN_KEY_REPORT_TABLE).filter("passed").count() == 6
    )
