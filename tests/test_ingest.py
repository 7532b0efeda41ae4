"""Tests for CSV ingestion. All input files, including their malformed lines, are synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfield.plans.ingest import queries, sql
from tallyfield.plans.ingest.detection import ingest_with_inferred_schema
from tallyfield.plans.ingest.staging import Staging, ingest, count_line_outcomes
from tallyfield.sources import deliveries
from tallyfield.sources.files import HadoopFolder
from tallyfield.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.inputs import format_csv_line, write_file


def read_staged(staging: Staging, *columns: str):
    return staging.interviews().select("survey_year", "seqno", *columns)


def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    write_file(
        tmp_path,
        "2011/a.csv",
        "SEQNO,_STATE,EMPLOY,NATTMPTS",
        "201100000001.0,48.0,3.0,",
    )
    write_file(
        tmp_path,
        "2011/b +%41.csv",
        "\ufeffemploy,Unknown,_state,seqno",
        '4,0,"25",2',
        line_end="\r\n",
    )
    write_file(
        tmp_path, "2013/a.csv", "REMARK,_STATE,SEQNO,EMPLOY1", '" a,""b""\\\r ",25,3,5'
    )
    write_file(tmp_path, "notes/readme.txt", "SEQNO,_STATE", "9,9")
    staging = ingest(warehouse.staging, str(tmp_path))
    assert_same_rows(
        read_staged(staging, "_state", "employ", "employ1", "nattmpts", "remark"),
        [
            (2011, 201100000001, 48, 3, None, None, None),
            (2011, 2, 25, 4, None, None, None),
            (2013, 3, 25, None, 5, None, ' a,"b"\\\r '),
        ],
    )
    assert_same_rows(
        count_line_outcomes(staging.lines()).select("file_name"),
        [("a.csv",), ("a.csv",), ("b +%41.csv",)],
    )


def test_rejected_lines_are_stored_with_their_reason(warehouse, tmp_path):
    rejects = {
        "1,48,3": "field_count",
        "x,48": "not_a_number",
        ",48": "missing_key",
        '"1,48': "broken_quotes",
    }
    write_file(
        tmp_path,
        "2011/a.csv",
        "SEQNO,_STATE",
        "1,48",
        "",
        *rejects,
        "SEQNO,_STATE",
        "SEQNO,_STATE",
    )
    write_file(tmp_path, "2011/headless.csv", "2,48", "SEQNO,_STATE")
    staging = ingest(warehouse.staging, str(tmp_path))
    expected = [(2011, "a.csv", reason, line, 1) for line, reason in rejects.items()]
    expected += [(2011, "a.csv", "header", "SEQNO,_STATE", 2)]
    expected += [
        (2011, "headless.csv", "no_header", line, 1)
        for line in ("2,48", "SEQNO,_STATE")
    ]
    assert_same_rows(staging.rejected_lines(), expected)
    assert_same_rows(
        count_line_outcomes(staging.lines()),
        [(2011, "a.csv", 1, 6, 1), (2011, "headless.csv", 0, 2, 0)],
    )


def test_reload_overwrites_only_requested_year_partition(warehouse, tmp_path):
    write_file(tmp_path, "first/2011/a.csv", "SEQNO,_STATE", "1,48")
    write_file(tmp_path, "first/2012/a.csv", "SEQNO,_STATE", "2,48", "damaged")
    write_file(tmp_path, "second/2011/a.csv", "SEQNO,_STATE", "9,48")
    write_file(tmp_path, "second/2012/b.csv", "SEQNO,_STATE", "3,25")
    partition_2011 = Path(warehouse.root, "staging/delivered_lines/survey_year=2011")
    ingest(warehouse.staging, str(tmp_path / "first"))
    files = sorted(partition_2011.iterdir())
    for _ in range(2):
        staging = ingest(warehouse.staging, str(tmp_path / "second"), [2012])
        assert_same_rows(read_staged(staging), [(2011, 1), (2012, 3)])
    assert staging.rejected_lines().isEmpty()
    assert sorted(partition_2011.iterdir()) == files


def test_staged_files_are_sorted_by_state(warehouse, tmp_path):
    write_file(tmp_path, "2011/a.csv", "SEQNO,_STATE", "1,48", "2,6", "3,25", "4,6")
    ingest(warehouse.staging, str(tmp_path))
    files = Path(warehouse.root).glob("staging/delivered_lines/*/*.parquet")
    states = [
        state
        for file in files
        for state in pq.ParquetFile(file).read()["_state"].drop_null().to_pylist()
    ]
    assert states == [6, 6, 25, 48]


def test_missing_year_is_cleared_only_with_allow_missing(warehouse, tmp_path):
    write_file(tmp_path, "first/2011/a.csv", "SEQNO,_STATE", "1,48")
    staging = ingest(warehouse.staging, str(tmp_path / "first"))
    with pytest.raises(FileNotFoundError):
        ingest(warehouse.staging, str(tmp_path / "mistyped"), [2011])
    assert staging.interviews().count() == 1
    ingest(warehouse.staging, str(tmp_path / "mistyped"), [2011], allow_missing=True)
    assert staging.interviews().isEmpty() and staging.rejected_lines().isEmpty()


def test_large_files_are_restored_in_parts_and_read_in_splits(
    spark, warehouse, awkward_dir, tmp_path, setting, monkeypatch
):
    restored_dir = tmp_path / "restored"
    deliveries.restore_files(
        read_table(spark, awkward_dir, "survey_csv_lines"),
        str(restored_dir),
        lines_per_part=100,
    )
    assert len(list(restored_dir.glob("survey_year=2012/*/part=*"))) > 1

    setting("spark.sql.files.maxPartitionBytes", 4_000)
    setting("spark.tallyfield.broadcastRowLimit", 0)
    monkeypatch.setattr(deliveries, "_STRETCH_BYTES", 7_000)
    staging = ingest(warehouse.staging, str(restored_dir))
    setting("spark.sql.files.maxPartitionBytes", "128m")
    assert_matches_sql(staging.interviews(), awkward_dir, sql.STAGED_INTERVIEWS)
    assert_matches_sql(
        count_line_outcomes(staging.lines()), awkward_dir, sql.LOAD_AUDIT
    )


def test_schema_inference_keeps_all_columns_and_uses_majority_type(warehouse, tmp_path):
    lines = [
        "1,48,b'01',3.0,,\"a, b\"",
        "2,48,b'02',4,,7",
        "3,48,b'03',n/a,,",
        "4,48,short",
    ]
    write_file(
        tmp_path,
        "2011/a.csv",
        "SEQNO,_STATE,IDATE,Drinks per.`day`,UNUSED,NOTE",
        *lines,
    )
    write_file(tmp_path, "2011/b.csv", "note,_state,seqno", "plain,25,5")
    write_file(tmp_path, "2012/a.csv", "SEQNO,_STATE,IDATE", "6,48,20120101")
    write_file(tmp_path, "2013/a.csv", "SEQNO,_STATE")
    for _ in range(2):
        report = ingest_with_inferred_schema(warehouse.staging, str(tmp_path))

    interviews_2011 = (
        warehouse.staging.read("interviews_2011")
        .where("survey_year = 2011")
        .drop("survey_year")
    )
    assert interviews_2011.columns == [
        "seqno",
        "_state",
        "drinks per.`day`",
        "idate",
        "note",
        "unused",
    ]
    expected = [
        (1, 48, 3, "b'01'", "a, b", None),
        (2, 48, 4, "b'02'", "7", None),
        (5, 25, None, None, "plain", None),
    ]
    assert_same_rows(interviews_2011, expected)
    rejected = warehouse.staging.read("lines_2011").where(
        "outcome NOT IN ('loaded', 'header')"
    )
    assert_same_rows(
        rejected.select("outcome", "line_text"),
        [("not_a_number", lines[2]), ("field_count", lines[3])],
    )
    idate_report = report.where("column_name = 'idate'")
    assert_same_rows(
        idate_report, [(2011, "idate", "string", 3, 2), (2012, "idate", "double", 1, 1)]
    )
    assert warehouse.staging.read("interviews_2013").isEmpty()


def test_schema_inference_keeps_columns_from_header_only_files(warehouse, tmp_path):
    write_file(tmp_path, "2011/a.csv", "SEQNO,_STATE", "1,48", "damaged")
    write_file(tmp_path, "2011/pilot.csv", "SEQNO,_STATE,PILOTQ")
    report = ingest_with_inferred_schema(warehouse.staging, str(tmp_path))
    assert_same_rows(
        report.where("column_name = 'pilotq'"), [(2011, "pilotq", "double", 1, 0)]
    )
    assert_same_rows(
        warehouse.staging.read("rejected_2011"),
        [(2011, "a.csv", "field_count", "damaged", 1)],
    )


def test_underscore_prefixed_files_are_loaded_or_raise(
    spark, warehouse, tmp_path, setting, monkeypatch
):
    lines = ["\ufeffSEQNO,_STATE", *(f"{seqno},48" for seqno in range(40)), ""]
    write_file(tmp_path, "2011/_b é%41.csv", *lines, line_end="\r\n")
    write_file(tmp_path, "2011/_SUCCESS", "no delivery")
    (tmp_path / "2011/_c.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    setting("spark.sql.files.maxPartitionBytes", 71)
    outcome_counts = count_line_outcomes(
        ingest(warehouse.staging, str(tmp_path)).lines()
    )
    setting("spark.sql.files.maxPartitionBytes", "128m")
    assert_same_rows(
        outcome_counts, [(2011, "_b é%41.csv", 40, 0, 1), (2011, "_c.csv.gz", 40, 0, 0)]
    )

    with pytest.raises(ValueError, match="underscore"):
        deliveries.Deliveries(spark, str(tmp_path)).arriving_lines()
    monkeypatch.setattr(HadoopFolder, "opens_in_tasks", lambda folder: False)
    with pytest.raises(ValueError, match="underscore"):
        ingest(warehouse.staging, str(tmp_path))


def test_schema_inference_handles_hundreds_of_columns(warehouse, tmp_path):
    names = [f"q{i:03}" for i in range(450)]
    values = [f"text {i}" if i % 15 == 0 else float(i) for i in range(450)]
    write_file(
        tmp_path,
        "2011/a.csv",
        format_csv_line(["seqno", "_state", *names]),
        format_csv_line([1, 48, *values]),
    )
    ingest_with_inferred_schema(warehouse.staging, str(tmp_path))
    assert_same_rows(
        warehouse.staging.read("interviews_2011"), [(1, 48, *values, 2011)]
    )


def test_schema_inference_matches_declared_schema_on_conforming_data(
    spark, small_dir, empty_dir
):
    staged_by_year = (
        run_sql(small_dir, sql.STAGED_INTERVIEWS).to_pandas().groupby("survey_year")
    )
    row_counts = staged_by_year.size()
    non_null_counts = staged_by_year.count()
    profile = run_sql(small_dir, sql.COLUMN_PROFILE).to_pandas().query("file_count > 0")
    expected = [
        (year, name, row_counts[year], non_null_counts[name][year])
        for year, name in profile.iloc[:, :2].to_numpy()
    ]
    assert_same_rows(
        queries.ingest_with_detected_schema(spark, small_dir).drop("stored_type"),
        expected,
    )
    assert queries.ingest_with_detected_schema(spark, empty_dir).isEmpty()


def test_mixing_streaming_and_batch_loads_raises(warehouse):
    Staging(warehouse.staging)
    with pytest.raises(ValueError):
        Staging(warehouse.staging, streamed=True)
