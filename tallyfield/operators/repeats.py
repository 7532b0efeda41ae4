"""Deduplication of wide tables without shuffling full-width rows.

A statistic reads a few answers, but detecting duplicate interviews requires all of them. ``distinct`` would pass every
column through two hash tables and a shuffle, so a 128-bit fingerprint is shuffled instead. When many answers are read,
they are packed as small integers.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, least, lit, rint, when, xxhash64

from tallyfield.functions.names import quoted
from tallyfield.functions.wide import without_whole_stage_codegen
from tallyfield.operators.lookups import unique_column_name
from tallyfield.schema import TWO_DIGIT_ANSWERS

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")

# The two arrays in ``deduplicate_rows`` take as much space in a row as this many columns.
_ARRAY_OVERHEAD = 5


def _fits_tinyint(answer: Column) -> Column:
    return answer.between(-128, 127) & (answer == rint(answer))


def deduplicate_rows(df: DataFrame, implied: Sequence[str] = ()) -> DataFrame:
    """Return the rows of ``df.distinct()``, packing the two-digit answers into one TINYINT array for the shuffle.

    Spark uses eight bytes per column of a shuffled row regardless of type, but stores array elements at their own
    size. A row with a fractional or out-of-range code also keeps its original answers, so packing is lossless.
    The answers are returned as computed columns: use ``filter_without_pushdown`` to filter on dozens of them.

    ``implied`` columns are functionally dependent on the others. When answers are packed, these columns are left out of
    the deduplication key and are shuffled only if read downstream.
    """
    answer_cols = [
        name
        for name, data_type in df.dtypes
        if name in TWO_DIGIT_ANSWERS and data_type == "double"
    ]
    if len(answer_cols) <= _ARRAY_OVERHEAD:
        return df.distinct()

    is_packable = {name: _fits_tinyint(col(name)) for name in answer_cols}
    packed = array(
        *[when(is_packable[name], col(name).cast("tinyint")) for name in answer_cols]
    )
    fallback = when(~least(*is_packable.values()), array(*answer_cols))
    codes_col = unique_column_name("codes", df)
    originals_col = unique_column_name("originals", df)
    packed_df = df.withColumns(
        {codes_col: packed, originals_col: without_whole_stage_codegen(fallback)}
    ).drop(*answer_cols)
    deduplicated_df = packed_df.dropDuplicates(
        [name for name in packed_df.columns if name not in implied]
    )
    unpacked = {
        name: coalesce(col(codes_col)[i], col(originals_col)[i])
        for i, name in enumerate(answer_cols)
    }
    return deduplicated_df.withColumns(unpacked).select(*map(quoted, df.columns))


def _null_safe_hash_inputs(name: str, data_type: str) -> list[Column]:
    """Return hash inputs that encode nulls. Spark's hashes skip nulls, so (null, 1) and (1, null) would collide."""
    value = col(name)
    # Answers are finite, so NaN is a safe sentinel for null.
    return (
        [coalesce(value, lit(math.nan))]
        if data_type == "double"
        else [value, value.isNull()]
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add the two ``FINGERPRINT_COLUMNS``, which hash every column and are equal for exact duplicates."""
    hash_inputs = [
        expr
        for name, data_type in df.dtypes
        for expr in _null_safe_hash_inputs(name, data_type)
    ]
    return df.withColumns(
        {
            name: xxhash64(lit(seed), *hash_inputs)
            for seed, name in enumerate(FINGERPRINT_COLUMNS)
        }
    )


def select_distinct_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the rows of ``df.distinct().select(*columns)``.

    The selected columns are part of the deduplication key, so filters on them can run before the shuffle. Only
    ``seqno``, which is rarely read and compresses poorly, may be compared by fingerprint alone. Duplicates are dropped
    map-side before the shuffle, however many there are.
    """
    selected_df = with_fingerprint(df).select(*columns, *FINGERPRINT_COLUMNS)
    return deduplicate_rows(selected_df, implied=["seqno"]).drop(*FINGERPRINT_COLUMNS)
