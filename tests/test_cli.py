"""End-to-end CLI tests, from synthetic CSV files to reports."""

import subprocess
import sys
from pathlib import Path

import pytest

import tallyfield
from tallyfield.cli import main
from tallyfield.plans.directory import get_all_queries
from tests.inputs import write_file


@pytest.fixture
def run(spark, tmp_path, capsys, request):
    """Provide a function that runs a CLI command on a per-test warehouse and returns stdout with spaces removed."""

    def run_command(*args: str) -> str:
        main(
            [
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--name",
                request.node.originalname,
                *args,
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_single_steps_lead_to_a_report(run, tmp_path):
    lines = [
        "SEQNO,_STATE,GENHLTH,SMOKDAY2",
        "1,48,2,3",
        "1,48,2,3",
        "2,48,2,",
        "3,1,1,1",
    ]
    write_file(tmp_path, "csv/2011/a.csv", *lines)
    assert "|2011|a.csv|4|0|0|" in run("ingest", "--input", str(tmp_path / "csv"))
    assert "|health_status|48|2|2|0|true|" in run(
        "model", "--states", "48", "--years", "2011"
    )
    assert "|tobacco_use|48|2|0|0|true|" in run("check", "foreign")
    assert run("cleanse", "tobacco_use", "--trial", "1").count("|48|") == 1
    for entity in ("demographic", "health_status", "tobacco_use"):
        run("cleanse", entity)
    assert "|general_health|48|2|1.5|" in run("publish")

    name = "test_single_steps_lead_to_a_report"
    view = f"{name}_reporting.smoking_by_general_health"
    show_result = subprocess.run(
        [
            sys.executable,
            "-m",
            "tallyfield",
            "--warehouse",
            tmp_path / "warehouse",
            "--name",
            name,
            "show",
            view,
        ],
        cwd=Path(tallyfield.__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "|48|2|1.5|" in show_result.stdout.replace(" ", "")


def test_ingest_with_inferred_schema_supports_standard_reports(
    run, tmp_path, awkward_dir
):
    write_file(
        tmp_path,
        "csv/2013/a.csv",
        "SEQNO,_STATE,SITE,JOB,EMPLOY1,GENHLTH,SMOKDAY2,ASTHMA",
        "1,48,N,5,4,4,3,1",
    )
    input_args = ["--input", str(tmp_path / "csv")]
    run("ingest", "--detect", *input_args)
    run("model", "--detected", "--years", "2013")
    assert "|48|4|3.0|" in run("query", "smoking_by_general_health")
    assert "|employment|48|5|1|3.0|" in run(
        "report", *input_args, "--years", "2013", "--rename", "employ", "job", "2013"
    )
    assert "|asthma|genhlth|200|1|1.0|" in run(
        "conditions", *input_args, "--data", awkward_dir, "--conditions", "asthma"
    )


def test_help_describes_each_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in get_all_queries().items()
    )
    assert (
        "smoking_by_general_health" in help_text
        and "restored_deliveries" not in help_text
    )


def test_jobs_on_a_folder_of_tables(run, awkward_dir):
    source_args = [
        "--source",
        f"SELECT * FROM parquet.`{awkward_dir}/interviews.parquet`",
    ]
    assert "|genhlth|" in run("quarantine", "--data", awkward_dir, *source_args)
    assert "|inserted|" in run(
        "merge", "tobacco_use", "--data", awkward_dir, *source_args
    )
    assert "|version_no|" in run("history", "--data", awkward_dir)
    run("stream", "latest", "--data", awkward_dir, "--partitions", "3")
    assert "|message_id|" in run(
        "show", "test_jobs_on_a_folder_of_tables_modelled.latest_interviews"
    )
