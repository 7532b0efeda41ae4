"""Parsing of raw CSV lines into typed interviews, using each source file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    get,
    lit,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallyfield.functions.csv_fields import (
    clear_field,
    parse_header,
    is_numeric_line,
    split_fields,
    unquote,
)
from tallyfield.functions.wide import without_whole_stage_codegen
from tallyfield.schema import INTERVIEWS_SCHEMA, KEY
from tallyfield.sources.deliveries import DeliveredLines, Deliveries

LOADED = "loaded"
EMPTY = "empty"
HEADER = "header"

# Metadata columns that ``parse_lines`` emits for each line, alongside the year and answers.
LINEAGE_COLUMNS = ("file_name", "outcome", "file_path", "line_text")


class _ColumnLayout:
    """Maps schema columns to a line's fields using their ``positions`` in the file header."""

    def __init__(self, schema: StructType):
        self.names = [name for name in schema.names if name != "survey_year"]
        self.texts = [
            name for name in self.names if schema[name].dataType == StringType()
        ]

    def positions(self, header: Column) -> Column:
        """Return each column's zero-based index in the header, or -1 if it is missing."""
        header_names = parse_header(header)
        return transform(
            lit(self.names),
            lambda name: (array_position(header_names, name) - 1).cast("int"),
        )

    def position(self, name: str) -> Column:
        return get("positions", self.names.index(name))

    def field(self, array_column: str, name: str) -> Column:
        return get(array_column, self.position(name))


def _with_numeric_fields(lines: DataFrame, layout: _ColumnLayout) -> DataFrame:
    """Add the split ``fields``, plus ``numeric_line`` and the unquoted ``numbers``, both with string fields blanked.

    This lets a single regex validate all numeric fields. Most lines have no text or quotes and are split only once.
    """
    numeric_line = col("numeric_line")
    numbers = col("numbers")
    lines = lines.withColumn("fields", split_fields(col("line_text")))
    lines = lines.withColumns({"numbers": col("fields"), "has_text": lit(False)})
    for name in layout.texts:
        has_value = layout.field("fields", name) != ""
        without_text = when(
            has_value, clear_field(numbers, layout.position(name))
        ).otherwise(numbers)
        lines = lines.withColumns(
            {"numbers": without_text, "has_text": col("has_text") | has_value}
        )
    rejoined = when(col("has_text"), array_join(numbers, ",")).otherwise(
        col("line_text")
    )
    unquoted = when(
        numeric_line.contains('"'), split(replace(numeric_line, lit('"')), ",")
    ).otherwise(numbers)
    return lines.withColumn("numeric_line", rejoined).withColumn("numbers", unquoted)


def _parse_outcome(layout: _ColumnLayout) -> Column:
    """Return 'loaded' for a valid line, otherwise the reason it is skipped or rejected."""
    line = col("line_text")
    seqno, state = (layout.field("numbers", name) for name in KEY)
    return (
        when(line == "", EMPTY)
        .when(col("header").isNull(), "no_header")
        .when(line == col("header"), HEADER)
        .when(col("fields").isNull(), "broken_quotes")
        .when(size("fields") != col("width"), "field_count")
        .when(~is_numeric_line(col("numeric_line")), "not_a_number")
        .when((seqno != "") & (state != ""), LOADED)
        .otherwise("missing_key")
    )


def parse_lines(
    deliveries: Deliveries,
    lines: DeliveredLines,
    schema: StructType = INTERVIEWS_SCHEMA,
) -> DataFrame:
    """Return one row per line with its ``outcome``: typed values for valid lines, raw text for the rest.

    ``schema`` must contain the key columns; any others must be doubles or strings. Every field outside its string
    columns must be numeric or empty.
    """
    layout = _ColumnLayout(schema)
    header = col("header")
    is_loaded = col("outcome") == LOADED
    lines_df = deliveries.with_headers(
        lines, positions=layout.positions(header), width=size(parse_header(header))
    )
    text_values = array(
        *[unquote(layout.field("fields", name)) for name in layout.texts]
    )
    validated_df = (
        _with_numeric_fields(lines_df, layout)
        .withColumn("outcome", _parse_outcome(layout))
        .withColumns(
            {
                "numbers": when(is_loaded, col("numbers")),
                "texts": when(is_loaded, text_values),
            }
        )
    )

    def cast_field(name: str) -> Column:
        raw_value = (
            get("texts", layout.texts.index(name))
            if name in layout.texts
            else layout.field("numbers", name)
        )
        return when(raw_value != "", raw_value.cast(schema[name].dataType)).alias(name)

    return validated_df.select(
        "survey_year",
        "file_name",
        without_whole_stage_codegen(col("outcome")).alias("outcome"),
        when(col("outcome") == HEADER, col("file_path")).alias("file_path"),
        when(~is_loaded, col("line_text")).alias("line_text"),
        *map(cast_field, layout.names),
    )
