"""Ingest jobs over the input tables, in which the CSV files are archived as numbered lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tallyfield.operators.shaping import round_to_integers
from tallyfield.plans.ingest.detection import ingest_with_inferred_schema
from tallyfield.plans.ingest.profile import profile_columns
from tallyfield.plans.ingest.staging import Staging, ingest, count_line_outcomes
from tallyfield.shared import new_checkpoint_path
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.deliveries import (
    Deliveries,
    restore_files,
    restore_with_original_names,
)
from tallyfield.sources.tables import Inputs, read_table


def _read_archive(
    spark: SparkSession, inputs: Inputs, table: str, years: Sequence[int] | None
) -> DataFrame:
    archive = read_table(spark, inputs, table)
    return archive if years is None else archive.filter(col("survey_year").isin(*years))


def restored_deliveries(
    spark: SparkSession, inputs: Inputs, years: Sequence[int] | None = None
) -> Deliveries:
    """Restore the archived CSV files for the given years (default: all) to the shared folder."""
    return restore_files(
        _read_archive(spark, inputs, "survey_csv_lines", years),
        new_checkpoint_path(spark, "deliveries"),
    )


def restore_exports(
    spark: SparkSession, inputs: Inputs, years: Sequence[int] | None = None
) -> Deliveries:
    """Restore the full exports, which have no declared schema, for the given years (default: all)."""
    return restore_with_original_names(
        _read_archive(spark, inputs, "wide_csv_lines", years),
        new_checkpoint_path(spark, "exports"),
    )


def _load_staging(spark: SparkSession, inputs: Inputs) -> Staging:
    return ingest(
        Warehouse.fresh(spark).staging, restored_deliveries(spark, inputs).folder
    )


def ingest_yearly_csv(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load every year's CSV files into staging, quarantine malformed lines, and return the staged interviews."""
    return _load_staging(spark, inputs).interviews()


def csv_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the CSV files and count the loaded, rejected and empty lines per file."""
    return count_line_outcomes(_load_staging(spark, inputs).lines())


def rejected_lines_by_reason(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the CSV files and count rejected lines by file and reason, for reporting back to the data provider."""
    rejected_df = _load_staging(spark, inputs).rejected_lines()
    return rejected_df.groupBy("survey_year", "file_name", "reason").agg(
        F.sum("copies").alias("line_count")
    )


def ingest_with_detected_schema(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load each year into its own table with an inferred schema, and report the columns and their types."""
    return ingest_with_inferred_schema(
        Warehouse.fresh(spark).staging, restored_deliveries(spark, inputs).folder
    )


def replace_staged_year(
    spark: SparkSession, inputs: Inputs, year: int = 2013
) -> DataFrame:
    """Overwrite one staged year with its CSV delivery, and return control totals per year and state."""
    staging = Staging(Warehouse.fresh(spark).staging)
    staging.adopt(read_table(spark, inputs, "interviews"))
    staging.load(restored_deliveries(spark, inputs, [year]), [year], allow_missing=True)
    return (
        round_to_integers(staging.interviews(), ["_state"])
        .groupBy("survey_year", "_state")
        .agg(
            count("*").alias("row_count"),
            count_distinct("seqno").alias("key_count"),
            coalesce(F.sum("genhlth"), lit(0.0)).alias("genhlth_sum"),
        )
    )


def csv_schema_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile each year's CSV columns and types, flagging those that are new, missing or entirely blank."""
    return profile_columns(read_table(spark, inputs, "survey_csv_lines"))
