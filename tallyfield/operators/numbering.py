"""Consecutive, globally ordered row numbers without shuffling to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tallyfield.shared import checkpoint

# ``monotonically_increasing_id`` stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_row_index(
    df: DataFrame, order: Sequence[Column], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index following ``order``, and return the DataFrame and its row count.

    Rows are range-partitioned, sorted and checkpointed, so executor loss cannot renumber them. Only one count per
    partition is collected. Tied rows get consecutive indices, and large ties are split by source partition.
    """
    partitioned_df = df.withColumn(index_col, spark_partition_id()).repartitionByRange(
        *order, col(index_col)
    )
    sorted_df = checkpoint(
        partitioned_df.sortWithinPartitions(*order).withColumn(
            index_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(index_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return (
        sorted_df.withColumn(
            index_col, partition_offset + col(index_col) % (1 << _ROW_OFFSET_BITS)
        ),
        offsets[-1],
    )
