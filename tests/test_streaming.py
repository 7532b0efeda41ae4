"""Tests for streaming jobs with incremental input and failures in the middle of a micro-batch."""

import itertools
import tracemalloc
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, xxhash64
from tallyfield.plans.ingest.staging import Staging
from tallyfield.schema import ANSWER_ENTITIES
from tallyfield.sources.catalog import Layer
from tallyfield.sources.tables import read_table, stream_table
from tallyfield.streaming import changes, feed, loading, running, sql, summaries
from tallyfield.streaming.tables import get_live_batch_ids
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.inputs import read_rows, write_file, write_table


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a function that runs a stream, injects a failure after its first write, and restarts it."""

    def run(start_query) -> None:
        original_write = Layer.replace_partitions
        call_counter = itertools.count()

        def write_once_and_fail(layer, table, df):
            if next(call_counter) == 0:
                original_write(layer, table, df)
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Layer, "replace_partitions", write_once_and_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def replay_feed(spark, awkward_dir, tmp_path, run_with_a_stop):
    """Return a function that replays the edge-case feed in three batches; the second fails midway and is retried."""

    def replay(job) -> None:
        def start_query():
            return job(
                stream_table(spark, str(tmp_path), "interview_feed", files_per_batch=1)
            )

        messages = read_rows(awkward_dir, "interview_feed")
        write_table(tmp_path, "interview_feed", messages[0::3], "first")
        start_query().awaitTermination()
        write_table(tmp_path, "interview_feed", messages[1::3], "second")
        write_table(tmp_path, "interview_feed", messages[2::3], "third")
        run_with_a_stop(start_query)

    return replay


def test_messages_are_written_to_each_entity_table_exactly_once(
    warehouse, awkward_dir, replay_feed
):
    layer = warehouse.modelled
    replay_feed(lambda messages_df: feed.start_cleansing_stream(messages_df, layer))
    assert_matches_sql(
        feed.read_cleansed_messages(layer), awkward_dir, sql.CLEANSED_MESSAGES
    )
    distinct_count = len(
        {message["message_id"] for message in read_rows(awkward_dir, "interview_feed")}
    )
    assert [
        layer.read(feed.feed_table_name(entity)).count() for entity in ANSWER_ENTITIES
    ] == [distinct_count] * 4


def test_upsert_keeps_latest_interview_regardless_of_arrival_order(
    warehouse, awkward_dir, replay_feed
):
    replay_feed(
        lambda messages_df: feed.start_upsert_stream(
            messages_df, warehouse.modelled, fold_every=2
        )
    )
    assert_matches_sql(
        warehouse.modelled.read(feed.LATEST_INTERVIEWS_TABLE),
        awkward_dir,
        sql.LATEST_INTERVIEWS,
    )


def test_corrections_replace_earlier_values_in_health_averages(
    warehouse, awkward_dir, replay_feed
):
    replay_feed(
        lambda messages_df: summaries.track_health_averages(
            messages_df, warehouse.reporting
        )
    )
    assert_matches_sql(
        warehouse.reporting.read(summaries.HEALTH_AVERAGES_VIEW),
        awkward_dir,
        sql.CURRENT_HEALTH_AVERAGES,
    )


def test_late_messages_update_their_windows_in_any_time_zone(
    warehouse, awkward_dir, replay_feed, setting
):
    setting("spark.sql.session.timeZone", "America/Chicago")
    replay_feed(
        lambda messages_df: summaries.track_smoking_rates(
            messages_df, warehouse.reporting
        )
    )
    assert_matches_sql(
        warehouse.reporting.read(summaries.SMOKING_RATES_VIEW),
        awkward_dir,
        sql.ROLLING_SMOKING_RATES,
    )


def test_unmatched_sections_are_joined_after_restart(
    spark, warehouse, awkward_dir, tmp_path, run_with_a_stop
):
    table_names = ("health_status", "tobacco_use")

    def start_query():
        section_streams = (
            stream_table(spark, str(tmp_path), name, files_per_batch=1)
            for name in table_names
        )
        return summaries.track_smoking_report(*section_streams, warehouse.reporting)

    health_rows, tobacco_rows = (read_rows(awkward_dir, name) for name in table_names)
    write_table(tmp_path, "health_status", health_rows[0::2], "first")
    write_table(tmp_path, "tobacco_use", [], "first")
    start_query().awaitTermination()
    assert warehouse.reporting.read(summaries.SMOKING_REPORT_VIEW).isEmpty()
    write_table(tmp_path, "health_status", health_rows[1::2], "second")
    write_table(tmp_path, "tobacco_use", tobacco_rows[0::2], "second")
    write_table(tmp_path, "tobacco_use", tobacco_rows[1::2], "third")
    run_with_a_stop(start_query)
    report_df = warehouse.reporting.read(summaries.SMOKING_REPORT_VIEW)
    assert_matches_sql(report_df, awkward_dir, sql.CURRENT_SMOKING_BY_GENERAL_HEALTH)


def test_batch_updates_only_affected_state_and_removes_stale_totals(
    spark, warehouse, tmp_path
):
    for batch_id in range(40):
        seqnos = [
            batch_id * changes.SEQNOS_PER_STATE_ENTRY,
            batch_id // 2 * changes.SEQNOS_PER_STATE_ENTRY,
        ]
        answers = {"_state": 48, "genhlth": batch_id}
        rows = [
            answers | {"message_id": 2 * batch_id + i, "seqno": seqno}
            for i, seqno in enumerate(seqnos)
        ]
        write_table(tmp_path, "interview_feed", rows, f"part{batch_id}")
    original_conf = spark.conf.getAll
    messages_df = stream_table(
        spark, str(tmp_path), "interview_feed", files_per_batch=1
    )
    query = summaries.track_health_averages(
        messages_df, warehouse.reporting, partitions=1
    )
    assert spark.conf.getAll == original_conf
    query.awaitTermination()

    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert len(state_metrics) == state_metrics[-1].numRowsTotal == 40
    assert all(
        metrics.numRowsUpdated <= 2 and metrics.numShufflePartitions == 1
        for metrics in state_metrics
    )
    assert len(list(Path(warehouse.root).glob("reporting/*_batches/batch_id=*"))) == 2
    assert_matches_sql(
        warehouse.reporting.read(summaries.HEALTH_AVERAGES_VIEW),
        str(tmp_path),
        sql.CURRENT_HEALTH_AVERAGES,
    )


def test_worker_memory_is_bounded_when_rows_produce_no_deltas(
    spark, warehouse, tmp_path
):
    row_count = 150 * changes.SEQNOS_PER_STATE_ENTRY
    output_rows = []
    noise_cols = (xxhash64("id", lit(i)).alias(f"noise{i}") for i in range(20))
    df = spark.range(row_count).select(
        col("id").alias("seqno"), lit(48).cast("long").alias("_state"), *noise_cols
    )
    df.write.parquet(str(tmp_path / "rows"))

    def measure_memory_at_last_entry(entry: pd.DataFrame) -> pd.DataFrame:
        measurements = []
        if entry["seqno"].min() == 0:
            tracemalloc.start()
        if entry["seqno"].max() == row_count - 1:
            measurements.append((48, tracemalloc.get_traced_memory()[0]))
            tracemalloc.stop()
        return pd.DataFrame(measurements, columns=["_state", "held"])

    def collect_batch(batch_df, _) -> None:
        output_rows.extend(batch_df.collect())

    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "rows"))
    memory_df = changes.compute_aggregate_deltas(
        stream_df,
        lambda entry: entry,
        measure_memory_at_last_entry,
        ["_state"],
        ["held"],
    )
    running.start(
        memory_df, collect_batch, warehouse.reporting, "memory", None, partitions=1
    ).awaitTermination()
    [(_, allocated_bytes)] = output_rows
    assert 0 < allocated_bytes < row_count * len(df.columns) * 8 / 3


def test_state_is_compressed_and_uncompressed_state_is_still_readable():
    state_pdf = pd.DataFrame(
        {
            "seqno": range(changes.SEQNOS_PER_STATE_ENTRY),
            "_state": 48,
            "genhlth": -(2**63),
        }
    )
    compressed = changes._serialize_state(state_pdf)
    uncompressed = state_pdf.to_numpy("<i8").tobytes()
    assert len(compressed) < len(uncompressed) / 5
    assert all(
        changes._deserialize_state(blob, list(state_pdf)).equals(state_pdf)
        for blob in (compressed, uncompressed)
    )


def test_compaction_removes_old_partitions_and_reads_avoid_shuffle(
    spark, warehouse, tmp_path, capsys
):
    for batch_id in range(7):
        write_table(
            tmp_path,
            "interview_feed",
            [{"message_id": batch_id, "seqno": batch_id % 3, "_state": 48}],
            f"p{batch_id}",
        )
    messages_df = stream_table(
        spark, str(tmp_path), "interview_feed", files_per_batch=1
    )
    feed.start_upsert_stream(
        messages_df, warehouse.modelled, partitions=2, fold_every=2
    ).awaitTermination()
    remaining_partitions = sorted(
        path.name for path in Path(warehouse.root).glob("modelled/*_batches/batch_id=*")
    )
    assert remaining_partitions == ["batch_id=3", "batch_id=5", "batch_id=6"]
    latest_df = warehouse.modelled.read(feed.LATEST_INTERVIEWS_TABLE)
    assert_same_rows(latest_df.select("seqno", "message_id"), [(0, 6), (1, 4), (2, 5)])
    latest_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_each_file_is_loaded_exactly_once(warehouse, tmp_path: Path, run_with_a_stop):
    def start_query():
        return loading.start_file_ingest_stream(warehouse.staging, str(tmp_path))

    # The files, including the malformed line, are synthetic.
    write_file(tmp_path, "2011/a.csv", "SEQNO,_STATE", "1,48", "", "damaged")
    start_query().awaitTermination()
    write_file(tmp_path, "2011/b.csv", "_state,seqno", "25,2", "25,2", "_state,seqno")
    write_file(tmp_path, "2012/a.csv", "SEQNO,_STATE")
    run_with_a_stop(start_query)

    expected_ledger = [
        (2011, "a.csv", 1, 1, 1),
        (2011, "b.csv", 2, 1, 0),
        (2012, "a.csv", 0, 0, 0),
    ]
    assert_same_rows(loading.read_ledger(warehouse.staging), expected_ledger)
    staging = Staging(warehouse.staging, streamed=True)
    assert_same_rows(
        staging.interviews().select("seqno", "_state"), [(1, 48), (2, 25), (2, 25)]
    )
    rejected_df = staging.rejected_lines().select("file_name", "line_text")
    assert_same_rows(rejected_df, [("a.csv", "damaged"), ("b.csv", "_state,seqno")])


@pytest.mark.parametrize("fold_every", [2, 16])
def test_live_partitions_contain_each_batch_exactly_once(fold_every):
    batches_by_partition = {}
    for batch_id in range(600):
        before, after = get_live_batch_ids(batch_id, fold_every), get_live_batch_ids(
            batch_id + 1, fold_every
        )
        batches_by_partition[batch_id] = [
            batch_id,
            *(
                b
                for partition in before
                if partition not in after
                for b in batches_by_partition[partition]
            ),
        ]
        assert sorted(
            b for partition in after for b in batches_by_partition[partition]
        ) == list(range(batch_id + 1))
        assert len(after) <= 32
