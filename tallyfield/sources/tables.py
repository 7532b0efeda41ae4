"""Batch and streaming readers for the input tables of the built-in queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyfield.operators.repeats import select_distinct_rows
from tallyfield.schema import KEY, TABLE_SCHEMAS, Entity
from tallyfield.sources.catalog import Layer, Warehouse

# The source of a query's input tables: a warehouse, or a directory that stores each table as ``<name>.parquet``
# (either a single file or a directory of files).
Inputs = str | Warehouse

# A backlog is processed in micro-batches of this size, which limits how much is reprocessed after a restart.
BYTES_PER_BATCH = 256 * 1024**3


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table. Files are read with their declared schema to avoid a schema inference job."""
    if isinstance(inputs, Warehouse):
        return spark.table(inputs.find(name))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{inputs}/{name}.parquet")


def read_entities(
    spark: SparkSession, inputs: Inputs, entities: Iterable[Entity]
) -> dict[Entity, DataFrame]:
    """Read the table for each of the given entities."""
    return {entity: read_table(spark, inputs, entity.name) for entity in entities}


def read_distinct_interviews(
    spark: SparkSession, inputs: Inputs, *questions: str
) -> DataFrame:
    """Read interviews for statistics, deduplicated on all columns and with the key columns cast to BIGINT.

    If ``questions`` are given, return only those, the key and the year, keeping all other columns out of the shuffle.
    """
    interviews_df = read_table(spark, inputs, "interviews")
    distinct_df = (
        select_distinct_rows(interviews_df, *KEY, "survey_year", *questions)
        if questions
        else interviews_df.distinct()
    )
    return distinct_df.withColumns(
        {column: distinct_df[column].cast("long") for column in KEY}
    )


def register_input_table(layer: Layer, inputs: Inputs, name: str) -> str:
    """Return an input table's catalog name. File-based inputs are registered in ``layer`` without copying data."""
    if isinstance(inputs, Warehouse):
        return inputs.find(name)
    layer.attach(name, f"{inputs}/{name}.parquet", TABLE_SCHEMAS[name])
    return layer.qualified(name)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that limits micro-batches by file count if given, otherwise by size."""
    # By default Spark ignores files over a week older than the newest, which can skip copies with preserved timestamps.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added."""
    # The file source rejects a single-file path but accepts a glob that matches it.
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
