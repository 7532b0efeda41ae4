"""Aggregates and top-N queries over many-to-many joins, without materialising the full join.

Respondent keys are not unique, and answers such as general health have low cardinality, so these joins grow
quadratically with their input. Each side is therefore pre-aggregated or limited first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tallyfield.operators.ranking import first_n_rows_per_group
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.schema import KEY

ROWS_PER_CHUNK = 100
_MAX_CHUNKS_PER_ROW = 1_000_000


def paired_totals_sql(
    left: str, right: str, by: Sequence[str], sum_cols: Sequence[str]
) -> str:
    """Build SQL for totals over the join of ``left`` and ``right`` on the respondent key.

    The query returns ``pair_count`` and the sums of the right side's ``sum_cols``, grouped by state and the left side's
    ``by`` columns. Each respondent is pre-aggregated to one right row, and one left row per group.
    """
    group_by = ", ".join(["_state", *by])
    return f"""
        SELECT {group_by}, sum(left_rows * right_rows) AS pair_count,
               {", ".join(f"sum(left_rows * {column}) AS {column}" for column in sum_cols)}
        FROM (SELECT seqno, {group_by}, count(*) AS left_rows FROM {left} GROUP BY ALL)
        JOIN (SELECT seqno, _state, count(*) AS right_rows,
                     {", ".join(f"sum(double({column})) AS {column}" for column in sum_cols)}
              FROM {right} GROUP BY ALL) USING (seqno, _state)
        GROUP BY {group_by}
    """


def paired_totals(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Run ``paired_totals_sql`` on two DataFrames, summing named expressions over the right side."""
    measures_df = right.select(
        *KEY, *[expr.alias(name) for name, expr in sum_exprs.items()]
    )
    return left.sparkSession.sql(
        paired_totals_sql("{left}", "{right}", by, list(sum_exprs)),
        left=left,
        right=measures_df,
    )


def paired_means(
    left: DataFrame, right: DataFrame, by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Return ``pair_count`` and each value's mean over the joined pairs, ignoring nulls. Booleans yield proportions."""
    non_null_flags = {
        f"{name}_known": value.isNotNull() for name, value in values.items()
    }
    means = [try_divide(name, f"{name}_known").alias(name) for name in values]
    return paired_totals(left, right, by, {**values, **non_null_flags}).select(
        "_state", *by, "pair_count", *means
    )


def count_pairs(
    left: DataFrame, right: DataFrame, on: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count the rows of an inner join on a low-cardinality key as ``pair_count``, grouped by left's ``by`` columns."""
    right_counts = broadcast_if_small(
        right.groupBy(*on).agg(F.count("*").alias("partners"))
    )
    return (
        left.join(right_counts, list(on))
        .groupBy(*by)
        .agg(F.sum("partners").alias("pair_count"))
    )


def first_n_pairs(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    per: Sequence[str],
    count: int,
    how: str = "inner",
) -> DataFrame:
    """Return the first ``count`` rows of a join for each value of ``per``, a subset of the join keys.

    Pairs are ordered by the left side's non-key columns and then by the right side's. Only the first ``count`` rows
    per join key can appear in the result, so each side is limited before the join.
    """
    left_order, right_order = (
        [column for column in side.columns if column not in on]
        for side in (left, right)
    )
    joined_df = first_n_rows_per_group(left, on, left_order, count).join(
        first_n_rows_per_group(right, on, right_order, count), list(on), how
    )
    order = [*left_order, *right_order]
    return first_n_rows_per_group(joined_df, per, order, count).select(*per, *order)


def explode_counts_sql(
    counted: str,
    columns: Sequence[str],
    order: Sequence[str] = (),
    tasks: int | None = None,
) -> str:
    """Build SQL that repeats each row of ``counted`` ``pair_count`` times, sorted ascending by ``order`` if given.

    Rows are sorted before they are fully exploded. Large counts are split into chunks across ``tasks`` partitions. In
    a view, the reading session picks the partition count; chunks are small, so the shuffle size tracks the output size.
    """
    partition_by = ", ".join([*(order or columns), "chunk_start"])
    repartition_hint, sort_clause = (
        ("REPARTITION_BY_RANGE", f"SORT BY {partition_by}")
        if order
        else ("REPARTITION", "")
    )
    chunk_size = f"greatest({ROWS_PER_CHUNK}, pair_count DIV {_MAX_CHUNKS_PER_ROW})"
    return f"""
        SELECT {", ".join(columns)}
        FROM (SELECT /*+ {repartition_hint}({f"{tasks}, " if tasks else ""}{partition_by}) */ *
              FROM {counted} LATERAL VIEW explode(sequence(0L, pair_count - 1, {chunk_size})) AS chunk_start {sort_clause})
        LATERAL VIEW explode(sequence(1L, least(pair_count - chunk_start, {chunk_size}))) AS copy
    """
