"""Column profiling for each year's CSV files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    when,
)

from tallyfield.functions.csv_fields import (
    parse_header,
    is_numeric_line,
    is_number,
    split_fields,
    unquote,
)
from tallyfield.operators.shaping import union_all
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.sources.deliveries import get_archived_headers

_COUNT_COLUMNS = ("file_count", "empty_fields", "number_fields", "text_fields")


def count_fields(lines: DataFrame) -> DataFrame:
    """Count empty, numeric and text fields per year and column, for data lines whose field count matches ``names``."""
    line, fields = col("line_text"), col("fields")
    is_data_line = (line != col("header")) & (size(fields) == size("names"))
    fields_df = (
        lines.withColumns(
            {"fields": split_fields(line), "all_numbers": is_numeric_line(line)}
        )
        .select(
            "survey_year",
            "names",
            "all_numbers",
            posexplode(when(is_data_line, fields)).alias("position", "field"),
        )
        .select(
            "survey_year",
            "all_numbers",
            get("names", "position").alias("column_name"),
            unquote(col("field")).alias("text"),
        )
    )
    is_empty = col("text") == ""
    text_count = count_if(~is_empty & ~col("all_numbers") & ~is_number(col("text")))
    return fields_df.groupBy("survey_year", "column_name").agg(
        count_if(is_empty).alias("empty_fields"),
        (count_if(~is_empty) - text_count).alias("number_fields"),
        text_count.alias("text_fields"),
    )


def profile_columns(archive: DataFrame) -> DataFrame:
    """Profile every combination of year and column: file count, field counts, inferred type and whether it is new."""
    headers = broadcast_if_small(
        get_archived_headers(archive).withColumn("names", parse_header(col("header")))
    )
    header_columns_df = headers.select(
        "survey_year", explode("names").alias("column_name"), lit(1).alias("file_count")
    )
    years = headers.agg(collect_set("survey_year")).scalar()
    year_column_grid = (
        header_columns_df.select("column_name")
        .distinct()
        .withColumn("survey_year", explode(years))
    )
    counts = (
        union_all(
            [
                year_column_grid,
                header_columns_df,
                count_fields(archive.join(headers, ["survey_year", "file_name"])),
            ]
        )
        .groupBy("survey_year", "column_name")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS])
    )

    year = col("survey_year")
    is_present = col("file_count") > 0
    numeric_count = col("number_fields")
    text_count = col("text_fields")
    column_window = Window.partitionBy("column_name")
    first_seen = F.min(when(is_present, year)).over(column_window)
    detected_type = (
        when(~is_present, "absent")
        .when(numeric_count + text_count == 0, "blank")
        .when(numeric_count > text_count, "double")
        .otherwise("string")
    )
    return counts.withColumns(
        {
            "detected_type": detected_type,
            "is_new": is_present
            & (year == first_seen)
            & (year > F.min(year).over(column_window)),
        }
    )
