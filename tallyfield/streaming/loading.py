"""Streaming ingestion of CSV deliveries into staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyfield.plans.ingest.parsing import parse_lines
from tallyfield.plans.ingest.staging import Staging, count_line_outcomes
from tallyfield.sources.catalog import Layer
from tallyfield.sources.deliveries import DeliveredLines, Deliveries
from tallyfield.streaming.running import start
from tallyfield.streaming.tables import AppendOnlyTable

LEDGER_TABLE = "load_ledger"


def start_file_ingest_stream(
    layer: Layer,
    input_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new file's lines to staging exactly once, and record its line counts in ``load_ledger``.

    Spark's file source skips names that start with an underscore, so the stream fails if such a file is present.
    """
    deliveries = Deliveries(layer.spark, input_dir)
    staging = Staging(layer, streamed=True)
    ledger = AppendOnlyTable(
        layer, LEDGER_TABLE, count_line_outcomes(staging.lines()).schema
    )

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        deliveries.refuse_underscored(deliveries.years())
        staging.store(
            parse_lines(deliveries, DeliveredLines.scanned(lines_df)).withColumn(
                "batch_id", lit(batch_id)
            )
        )
        ledger.write(
            count_line_outcomes(staging.lines().filter(col("batch_id") == batch_id)),
            batch_id,
        )

    return start(
        deliveries.arriving_lines(files_per_batch),
        write_batch,
        layer,
        LEDGER_TABLE,
        trigger_interval,
    )


def read_ledger(layer: Layer) -> DataFrame:
    """Return one row of line counts per loaded file, summed across batches."""
    counts = [
        F.sum(column).alias(column)
        for column in ("loaded_rows", "rejected_lines", "empty_lines")
    ]
    return layer.read(LEDGER_TABLE).groupBy("survey_year", "file_name").agg(*counts)
