"""Means, standard deviations and quantiles of coded answers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    stddev_samp,
    when,
)

STATISTICS = {
    "mean": avg,
    "deviation": stddev_samp,
    "filled": count,
    "distinct": count_distinct,
}


def summarise(
    df: DataFrame, statistic: str, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one of ``STATISTICS`` per group, or over all rows. ``columns`` maps output names to input columns."""
    return df.groupBy(*by).agg(
        *[STATISTICS[statistic](column).alias(name) for name, column in columns.items()]
    )


def histogram(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``rows`` per group and non-null value. Output size depends on cardinality, not on row count."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("rows"))
    )


def percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return nearest-rank percentiles per group: the smallest value with at least ``pct`` percent of rows at or below it.

    They are computed from the histogram, which for coded values is both exact and cheaper than a quantile sketch.
    """
    group_window = Window.partitionBy(*by)
    cumulative_df = histogram(df, by, value_col).withColumns(
        {
            "reached": F.sum("rows").over(group_window.orderBy(value_col)),
            "row_count": F.sum("rows").over(group_window),
        }
    )
    scaled_rank = col("row_count") * col("pct")
    return (
        cumulative_df.withColumn(
            "pct", explode(lit(list(percents)).cast("array<long>"))
        )
        .filter(
            ((col("reached") - col("rows")) * 100 < scaled_rank)
            & (scaled_rank <= col("reached") * 100)
        )
        .select(*by, "pct", "row_count", value_col)
    )


def pivot_by_state(
    summary_df: DataFrame, key_col: str, measures: Sequence[str], states: Sequence[int]
) -> DataFrame:
    """Pivot one row per state and ``key_col`` into ``<measure>_<state>`` columns, keeping keys found in all states."""
    columns = [
        F.max(when(col("_state") == state, col(measure))).alias(f"{measure}_{state}")
        for state in states
        for measure in measures
    ]
    pivoted_df = (
        summary_df.filter(col("_state").isin(*states))
        .groupBy(key_col)
        .agg(count("*").alias("_states"), *columns)
    )
    return pivoted_df.filter(col("_states") == len(states)).drop("_states")
