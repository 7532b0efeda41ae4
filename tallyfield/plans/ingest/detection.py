"""Ingestion with schema inference, for deliveries that contain columns outside the declared schema.

Each column's type is inferred from the majority of its values. Spark's built-in inference would type a column with
millions of numbers as string because of one malformed line; this module rejects that line instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, explode, lit
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyfield.functions.csv_fields import parse_header
from tallyfield.functions.names import in_backticks, quoted
from tallyfield.operators.shaping import aggregate_rows, union_all
from tallyfield.plans.ingest.parsing import LOADED, LINEAGE_COLUMNS, parse_lines
from tallyfield.plans.ingest.profile import count_fields
from tallyfield.plans.ingest.staging import rejects_sql
from tallyfield.schema import KEY
from tallyfield.session import run_concurrently
from tallyfield.sources.catalog import Layer
from tallyfield.sources.deliveries import Deliveries

MAX_COLUMNS = 10_000

_REPORT_SCHEMA = "survey_year long, column_name string, stored_type string, row_count long, filled_rows long"


def infer_schema(deliveries: Deliveries, year: int) -> StructType:
    """Infer a year's schema: key columns, then the rest sorted by name, as string if mostly text, otherwise double."""
    lines = deliveries.lines([year])
    column_names = parse_header(col("header"))
    is_text = (col("text_fields") > 0) & (col("text_fields") >= col("number_fields"))
    types_df = count_fields(deliveries.with_headers(lines, names=column_names)).select(
        "column_name", is_text.alias("text")
    )
    header_columns_df = lines.files.select(
        explode(column_names).alias("column_name"), lit(False).alias("text")
    )
    is_text_by_column = dict(
        types_df.union(header_columns_df)
        .groupBy("column_name")
        .agg(bool_or("text"))
        .take(MAX_COLUMNS + 1)
    )
    if len(is_text_by_column) > MAX_COLUMNS:
        raise ValueError(
            f"The files of {year} have more than {MAX_COLUMNS} different columns."
        )
    if reserved := {"", "survey_year", *LINEAGE_COLUMNS}.intersection(
        is_text_by_column
    ):
        raise ValueError(
            f"The files of {year} cannot have columns named {sorted(reserved)}."
        )
    answer_fields = [
        StructField(name, StringType() if is_text_by_column[name] else DoubleType())
        for name in sorted(is_text_by_column.keys() - KEY)
    ]
    return StructType(
        [*(StructField(name, DoubleType()) for name in KEY), *answer_fields]
    )


def load_year_with_inferred_schema(
    layer: Layer, deliveries: Deliveries, year: int
) -> DataFrame:
    """Overwrite ``lines_<year>``, publish ``interviews_<year>`` and ``rejected_<year>``, and return the interviews."""
    schema = infer_schema(deliveries, year)
    table = f"lines_{year}"
    layer.replace(table, parse_lines(deliveries, deliveries.lines([year]), schema))
    layer.publish(f"rejected_{year}", rejects_sql(layer.qualified(table)))
    columns = map(in_backticks, [*schema.names, "survey_year"])
    loaded_filter = f"outcome = '{LOADED}'"
    interviews_sql = f"SELECT {', '.join(columns)} FROM {layer.qualified(table)} WHERE {loaded_filter}"
    return layer.publish(f"interviews_{year}", interviews_sql)


def load_years_with_inferred_schema(
    layer: Layer, input_folder: str, years: Sequence[int] | None = None
) -> dict[int, DataFrame]:
    """Run ``load_year_with_inferred_schema`` concurrently for the given years (default: all)."""
    deliveries = Deliveries(layer.spark, input_folder)
    years = deliveries.years() if years is None else years
    deliveries.require(years)
    return run_concurrently(
        layer.spark,
        lambda year: load_year_with_inferred_schema(layer, deliveries, year),
        years,
    )


def ingest_with_inferred_schema(
    layer: Layer, input_folder: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Load the given years (default: all) and report each stored column's type and non-null count."""

    def summarise_columns(year: int, interviews: DataFrame) -> DataFrame:
        column_stats = {
            name: {
                "stored_type": lit(data_type),
                "row_count": count("*"),
                "filled_rows": count(quoted(name)),
            }
            for name, data_type in interviews.drop("survey_year").dtypes
        }
        return aggregate_rows(interviews, [], column_stats, "column_name").withColumn(
            "survey_year", lit(year)
        )

    reports = (
        summarise_columns(*item)
        for item in load_years_with_inferred_schema(layer, input_folder, years).items()
    )
    return union_all(
        [layer.spark.createDataFrame([], _REPORT_SCHEMA).limit(0), *reports]
    )
