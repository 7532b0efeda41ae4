"""Top-N rows of a table or of each group. Each task applies the limit locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfield.operators.shaping import union_all

_MAX_SEPARATE_SCANS = 32


def first_n_rows(df: DataFrame, count: int, order: Sequence[str] = ()) -> DataFrame:
    """Return the first ``count`` rows by ascending ``order``, nulls first.

    Ties are broken by state, interview number and then the remaining columns, so the result is deterministic.
    """
    tie_breakers = [
        column for column in ("_state", "seqno", *df.columns) if column in df.columns
    ]
    return df.orderBy(*dict.fromkeys([*order, *tie_breakers])).limit(count)


def first_n_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group by ascending ``order``.

    Spark applies the limit before the shuffle up to ``spark.sql.optimizer.windowGroupLimitThreshold`` rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") <= count)
        .drop("_position")
    )


def limit_per_group(df: DataFrame, group_col: str, count: int) -> DataFrame:
    """Return up to ``count`` arbitrary rows for each value of ``group_col``.

    For a low-cardinality column, each value gets its own scan that stops at the limit, which avoids a sort.
    """
    values = df.select(group_col).distinct().take(_MAX_SEPARATE_SCANS + 1)
    if not 0 < len(values) <= _MAX_SEPARATE_SCANS:
        return first_n_rows_per_group(df, [group_col], [group_col], count)
    return union_all(
        df.filter(col(group_col).eqNullSafe(value)).limit(count) for (value,) in values
    )
