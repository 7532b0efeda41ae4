"""Streaming jobs over a directory of input tables. Each processes all available data and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession
from tallyfield.plans.ingest.queries import restored_deliveries
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.tables import read_table, stream_table
from tallyfield.streaming import feed, loading, summaries


def stream_load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming CSV file into staging exactly once, and return the ledger of line counts per file."""
    layer = Warehouse.fresh(spark).staging
    loading.start_file_ingest_stream(
        layer, restored_deliveries(spark, data_dir).folder
    ).awaitTermination()
    return loading.read_ledger(layer)


def stream_cleanse_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming interviews, split them into four cleansed tables, and return the joined result."""
    layer = Warehouse.fresh(spark).modelled
    feed.start_cleansing_stream(
        stream_table(spark, data_dir, "interview_feed"), layer
    ).awaitTermination()
    return feed.read_cleansed_messages(layer)


def stream_upsert_latest_interview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each respondent's latest interview, handling late and out-of-order corrections."""
    layer = Warehouse.fresh(spark).modelled
    feed.start_upsert_stream(
        stream_table(spark, data_dir, "interview_feed"), layer
    ).awaitTermination()
    return layer.read(feed.LATEST_INTERVIEWS_TABLE)


def stream_state_health_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain health averages per state, with corrections superseding earlier records."""
    layer = Warehouse.fresh(spark).reporting
    summaries.track_health_averages(
        stream_table(spark, data_dir, "interview_feed"), layer
    ).awaitTermination()
    return layer.read(summaries.HEALTH_AVERAGES_VIEW)


def stream_rolling_smoking_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each state's interview volume and smoking rate over four-week windows that slide weekly."""
    layer = Warehouse.fresh(spark).reporting
    summaries.track_smoking_rates(
        stream_table(spark, data_dir, "interview_feed"), layer
    ).awaitTermination()
    return layer.read(summaries.SMOKING_RATES_VIEW)


def stream_smoking_by_general_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the main smoking report from separate health and tobacco streams."""
    layer = Warehouse.fresh(spark).reporting
    health_df, tobacco_df = (
        stream_table(spark, data_dir, name) for name in ("health_status", "tobacco_use")
    )
    summaries.track_smoking_report(health_df, tobacco_df, layer).awaitTermination()
    return layer.read(summaries.SMOKING_REPORT_VIEW)
