"""End-to-end pipelines over input tables that archive the CSV files as numbered lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from tallyfield.operators.shaping import union_all
from tallyfield.plans.ingest.queries import restored_deliveries, restore_exports
from tallyfield.plans.modelling.entities import union_entities
from tallyfield.plans.reports.comparisons import COMPARISONS
from tallyfield.plans.workflows.detected_reports import build_detected_reports
from tallyfield.plans.workflows.refresh import RUNS_TABLE, refresh_state
from tallyfield.plans.workflows.state_reports import build_state_reports
from tallyfield.schema import (
    ANSWER_ENTITIES,
    MODELLED_STATES,
    MODELLED_YEARS,
    REPORTED_ENTITIES,
    Entity,
)
from tallyfield.shared import checkpoint, new_checkpoint_path
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.deliveries import restore_files
from tallyfield.sources.tables import Inputs, read_table


def _refresh_and_union_entities(
    spark: SparkSession, inputs: Inputs, state: int, entities: Sequence[Entity]
) -> DataFrame:
    folder = restored_deliveries(spark, inputs, MODELLED_YEARS).folder
    result = refresh_state(
        Warehouse.fresh(spark),
        folder,
        state,
        MODELLED_YEARS,
        entities,
        allow_missing=True,
    )
    return union_entities(result.cleansed)


def refresh_state_workflow(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Refresh state 25 from the CSV files, and return its cleansed demographic, health and tobacco rows."""
    return _refresh_and_union_entities(spark, inputs, 25, REPORTED_ENTITIES)


def refresh_state_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Refresh state 48 from the CSV files, including the health care entity, and return its cleansed rows."""
    return _refresh_and_union_entities(spark, inputs, 48, ANSWER_ENTITIES)


def csv_to_state_reports(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the full pipeline from CSV files to published comparisons, and return one row per modelled state."""
    folder = restored_deliveries(spark, inputs, MODELLED_YEARS).folder
    return build_state_reports(
        Warehouse.fresh(spark),
        folder,
        MODELLED_STATES,
        MODELLED_YEARS,
        allow_missing=True,
    )


def detected_csv_to_reports(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the full exports with inferred schemas and publish the smoking reports by health and by employment."""
    exports = restore_exports(spark, inputs, MODELLED_YEARS)
    return build_detected_reports(
        Warehouse.fresh(spark), exports.folder, exports.years()
    )


def refresh_states_incrementally(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Refresh state 25, then states 48 and 25 after a late-arriving file, and compare the states after each run."""
    warehouse = Warehouse.fresh(spark)
    folder = new_checkpoint_path(spark, "deliveries")
    archive_df = read_table(spark, inputs, "survey_csv_lines").filter(
        col("survey_year").isin(*MODELLED_YEARS)
    )
    is_latest_year = col("survey_year") == max(MODELLED_YEARS)
    last_file = archive_df.filter(is_latest_year).agg(F.max("file_name")).first()[0]
    is_late = is_latest_year & col("file_name").eqNullSafe(last_file)

    def refresh_and_compare(run_no: int, state: int) -> DataFrame:
        refresh_state(warehouse, folder, state, MODELLED_YEARS, allow_missing=True)
        comparisons_df = union_all(
            warehouse.reporting.read(f"compare_{comparison.name}")
            for comparison in COMPARISONS
        )
        grouped_by_state = comparisons_df.withColumnRenamed(
            "education", "educa"
        ).groupBy(col("state").cast("long").alias("_state"))
        means_df = grouped_by_state.agg(
            *(
                F.max(answer).alias(answer)
                for answer in ("educa", "genhlth", "smokday2")
            )
        )
        return checkpoint(means_df.withColumn("run_no", lit(run_no).cast("long")))

    restore_files(archive_df.filter(~is_late), folder)
    first_run_df = refresh_and_compare(1, 25)
    restore_files(archive_df.filter(is_late), folder)
    results_df = union_all(
        [first_run_df, refresh_and_compare(2, 48), refresh_and_compare(3, 25)]
    )
    runs_df = warehouse.staging.read(RUNS_TABLE).select(
        "run_no", size("years_loaded").cast("long")
    )
    load_counts_df = runs_df.toDF("run_no", "years_loaded")
    return results_df.join(load_counts_df, "run_no").select(
        "run_no", "_state", "years_loaded", "educa", "genhlth", "smokday2"
    )
