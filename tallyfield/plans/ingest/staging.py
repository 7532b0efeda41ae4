"""The staging layer: typed interviews and rejected lines, partitioned by survey year.

Valid and rejected lines share the ``delivered_lines`` table, so each delivery is parsed once and a year's interviews
and rejects are overwritten in the same commit. The ``interviews`` and ``rejected_lines`` views expose them separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, explode, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyfield.operators.shaping import union_all
from tallyfield.plans.ingest.parsing import EMPTY, LOADED, LINEAGE_COLUMNS, parse_lines
from tallyfield.schema import INTERVIEWS_SCHEMA
from tallyfield.sources.catalog import Layer
from tallyfield.sources.deliveries import Deliveries

LINES_TABLE = "delivered_lines"

_LINEAGE_FIELDS = [StructField(name, StringType()) for name in LINEAGE_COLUMNS]
_NO_DELIVERY = "no_delivery"


def rejects_sql(lines_table: str) -> str:
    """Build SQL for the distinct rejected lines per file, with their rejection reason and occurrence count."""
    # Only header lines have a file_path. Subtract one per file because the first header is not a reject.
    return f"""
        SELECT survey_year, file_name, outcome AS reason, line_text, count(*) - count(DISTINCT file_path) AS copies
        FROM {lines_table} WHERE outcome NOT IN ('{LOADED}', '{EMPTY}', '{_NO_DELIVERY}')
        GROUP BY survey_year, file_name, outcome, line_text HAVING copies > 0
    """


class Staging:
    """Manages a layer's staging tables, creating them if they do not exist.

    A layer loaded by a stream (``streamed``) is partitioned by micro-batch as well as by year.
    """

    def __init__(self, layer: Layer, streamed: bool = False):
        self.layer = layer
        batch_fields = [StructField("batch_id", LongType())] if streamed else []
        self._schema = StructType(
            INTERVIEWS_SCHEMA.fields + _LINEAGE_FIELDS + batch_fields
        )
        self._partition_by = ["survey_year", *[field.name for field in batch_fields]]
        layer.declare(LINES_TABLE, self._schema, self._partition_by)
        if streamed != ("batch_id" in self.lines().columns):
            raise ValueError(
                f"{layer.name} cannot be loaded both by a stream and by whole years."
            )
        lines_table = layer.qualified(LINES_TABLE)
        layer.publish(
            "interviews",
            f"SELECT {', '.join(INTERVIEWS_SCHEMA.names)} FROM {lines_table} WHERE outcome = '{LOADED}'",
        )
        layer.publish("rejected_lines", rejects_sql(lines_table))

    def lines(self) -> DataFrame:
        """Return every delivered line with its ``outcome``."""
        return self.layer.read(LINES_TABLE)

    def interviews(self) -> DataFrame:
        """Return the typed interviews parsed from valid lines."""
        return self.layer.read("interviews")

    def rejected_lines(self) -> DataFrame:
        """Return the distinct rejected lines per file, with their ``reason`` and occurrence count (``copies``)."""
        return self.layer.read("rejected_lines")

    def load(
        self, deliveries: Deliveries, years: Sequence[int], allow_missing: bool = False
    ) -> None:
        """Overwrite the given years with their deliveries. Other years are neither read nor rewritten.

        A missing year folder raises an error unless ``allow_missing`` is set, in which case that year is cleared.
        """
        if not allow_missing:
            deliveries.require(years)
        available_years = set(deliveries.years()).intersection(years)
        parsed_dfs = (
            [parse_lines(deliveries, deliveries.lines(years))]
            if available_years
            else []
        )
        self.layer.stamp(LINES_TABLE, dict.fromkeys(years, ""))
        self.store(union_all([*parsed_dfs, self._placeholders(years)]))

    def adopt(self, interviews: DataFrame) -> None:
        """Stage already typed ``interviews``, overwriting the years they cover."""
        self.layer.stamp(
            LINES_TABLE, dict.fromkeys(self.layer.yearly_stamps(LINES_TABLE), "")
        )
        self.store(interviews.withColumn("outcome", lit(LOADED)))

    def store(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``.

        Each task already has to sort by the partition columns. Also sorting by state enables Parquet page skipping
        for jobs that filter on a few states.
        """
        sorted_df = df.to(self._schema).sortWithinPartitions(
            *self._partition_by, "_state"
        )
        self.layer.replace_partitions(LINES_TABLE, sorted_df)

    def _placeholders(self, years: Sequence[int]) -> DataFrame:
        """Build one placeholder row per year, so its partition is overwritten even if the new delivery is empty."""
        survey_year = explode(lit(list(years)).cast("array<long>")).alias("survey_year")
        return self.layer.spark.range(1, numPartitions=1).select(
            survey_year, lit(_NO_DELIVERY).alias("outcome")
        )


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count the loaded, rejected and empty lines per file, excluding the header."""
    outcome = col("outcome")
    return (
        lines.filter(outcome != _NO_DELIVERY)
        .groupBy("survey_year", "file_name")
        .agg(
            count_if(outcome == LOADED).alias("loaded_rows"),
            (
                count_if(~outcome.isin(LOADED, EMPTY)) - count_distinct("file_path")
            ).alias("rejected_lines"),
            count_if(outcome == EMPTY).alias("empty_lines"),
        )
    )


def ingest(
    layer: Layer,
    input_folder: str,
    years: Sequence[int] | None = None,
    allow_missing: bool = False,
) -> Staging:
    """Load the given years (default: all) from a delivery folder. Reruns overwrite them, so the load is idempotent."""
    deliveries = Deliveries(layer.spark, input_folder)
    staging = Staging(layer)
    staging.load(
        deliveries, deliveries.years() if years is None else years, allow_missing
    )
    return staging
