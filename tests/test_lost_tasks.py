"""Test jobs whose tasks fail mid-execution and are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyfield.operators.sampling import sample_stratified_exact
from tallyfield.plans.cleansing import sql as cleansing_sql
from tallyfield.plans.cleansing.job import run_cleansing
from tallyfield.plans.estimation.linking import link_cases
from tallyfield.plans.learning.pooled_estimates import imputed_state_estimates
from tallyfield.plans.modelling import corrections
from tallyfield.plans.modelling import sql as modelling_sql
from tallyfield.schema import DEMOGRAPHIC, HEALTH
from tallyfield.sources.snapshots import read_snapshot
from tallyfield.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_cleansing_writes_no_duplicates_on_task_retry(
    spark, warehouse, awkward_dir, tmp_path
):
    df = read_table(spark, awkward_dir, DEMOGRAPHIC.name)
    run = run_cleansing(
        warehouse.modelled, DEMOGRAPHIC, fail_first_task_attempt(df), str(tmp_path)
    )
    assert_matches_sql(run.table, awkward_dir, cleansing_sql.CLEANSED_DEMOGRAPHIC)
    assert_same_rows(read_snapshot(spark, run.input_snapshot, DEMOGRAPHIC.schema), df)


def test_merge_does_not_drop_or_duplicate_messages_on_task_retry(
    spark, warehouse, awkward_dir
):
    interviews, feed = (
        fail_first_task_attempt(read_table(spark, awkward_dir, name))
        for name in ("interviews", "interview_feed")
    )
    corrections.write_merge_target(warehouse.modelled, "health", interviews, HEALTH)
    merged = corrections.merge_feed(warehouse.modelled, "health", feed)
    assert_matches_sql(
        merged.drop("recorded_at"), awkward_dir, modelling_sql.HEALTH_AFTER_MERGE
    )


def draw_a_tenth(interviews: DataFrame) -> DataFrame:
    return sample_stratified_exact(interviews, "_state", "seqno", 10)


@pytest.mark.parametrize(
    "job",
    [draw_a_tenth, link_cases, imputed_state_estimates],
    ids=lambda job: job.__name__,
)
def test_results_are_unaffected_by_task_retries_and_cache_eviction(
    spark, awkward_dir, job
):
    interviews = read_table(spark, awkward_dir, "interviews")
    retried_df = job(fail_first_task_attempt(interviews))
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(retried_df, job(interviews))
