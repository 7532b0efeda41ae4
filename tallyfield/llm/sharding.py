"""Deterministic shuffling and sharding via a Feistel permutation of row indices, using only built-in Spark functions.

The network permutes the smallest perfect-square domain that covers all rows (Black and Rogaway, 2002). An out-of-range
result is permuted again until it is a valid row index, which is known as cycle walking. A row's shard and slot thus
depend only on its index, the row count and the seed, and a new seed gives the next epoch's order without another sort.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyfield.functions.names import quoted
from tallyfield.llm.columns import flatten_struct
from tallyfield.operators.lookups import unique_column_name
from tallyfield.operators.numbering import add_row_index
from tallyfield.shared import checkpoint

_FEISTEL_ROUNDS = 6


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _feistel(index: Column, n_rows: int, seed: int) -> Column:
    radix = isqrt(max(n_rows - 1, 0)) + 1

    def apply_round(value: Column, step: Column) -> Column:
        left = _int_div(value, radix)
        right = value % radix
        return (
            right * radix
            + (left + pmod(xxhash64(lit(seed).cast("long"), step, right), lit(radix)))
            % radix
        )

    return aggregate(
        sequence(lit(1).cast("long"), lit(_FEISTEL_ROUNDS)), index, apply_round
    )


def _max_cycle_walk_length(spark: SparkSession, n_rows: int, seed: int) -> int:
    """Return the maximum number of Feistel passes per row. Fewer than 2 * sqrt(``n_rows``) rows need more than one."""
    pending, walk_length = spark.range(n_rows), 0
    while not pending.isEmpty():
        pending = checkpoint(
            pending.select(_feistel(col("id"), n_rows, seed).alias("id")).filter(
                col("id") >= n_rows
            )
        )
        walk_length += 1
    return walk_length


def shuffled_position(
    spark: SparkSession, row_index: Column, n_rows: int, seed: int = 0
) -> Column:
    """Map a row index in [0, ``n_rows``) to its shuffled position. The mapping is a bijection."""

    def apply_cycle_walk_step(value: Column, _: Column) -> Column:
        return when(value < n_rows, value).otherwise(_feistel(value, n_rows, seed))

    extra_steps = array_repeat(lit(0), _max_cycle_walk_length(spark, n_rows, seed) - 1)
    return aggregate(
        extra_steps,
        _feistel(row_index.cast("long"), n_rows, seed),
        apply_cycle_walk_step,
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    doc_id: str = "doc_id",
    content: Sequence[str] = ("text",)
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard sizes differ by at most one row, and slots are 0-based.

    Rows are indexed by id (nulls first) and then by the hash of their ``content``, so the result does not depend on
    input partitioning. Rows that tie on both get distinct positions in arbitrary order. Duplicate, null, empty and very
    long texts are shuffled like any other. Other columns pass through unless their names collide with an output column.
    If there are fewer rows than shards, or no rows at all, the trailing shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    index_col, position_col, assignment_col = (
        unique_column_name(name, df) for name in ("number", "position", "place")
    )
    indexed_df, n_rows = add_row_index(
        df, [quoted(doc_id), xxhash64(lit(0), *map(quoted, content))], index_col
    )
    shuffled_df = indexed_df.withColumn(
        position_col, shuffled_position(df.sparkSession, col(index_col), n_rows, seed)
    )
    assignment = struct(
        col(index_col).alias("row_number"),
        (col(position_col) % n_shards).cast("int").alias("shard"),
        _int_div(col(position_col), n_shards).alias("slot"),
    )
    return flatten_struct(
        shuffled_df.withColumn(assignment_col, assignment).drop(
            index_col, position_col
        ),
        assignment_col,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=N`` Parquet partition. Reading its files in name order gives slot order.

    Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
