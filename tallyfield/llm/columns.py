"""Column helpers that isolate an operator's intermediate data from its other input columns."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from tallyfield.functions.names import quoted

# Word delimiters: exactly the characters that ``bytes.split()`` splits on.
WHITESPACE = " \t\n\x0b\x0c\r"

_CHUNK_SIZE = 1 << 20


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(quoted(name), lit(""))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(f"[^{WHITESPACE}]+")).cast("long")


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any existing columns of the same name."""
    fields = df.schema[struct_col].dataType.names
    return df.drop(*fields).select("*", f"{struct_col}.*").drop(struct_col)


def iter_array_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about a million bytes or list items. An oversized value ends its chunk unsplit."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _CHUNK_SIZE, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def apply_in_chunks(
    transform: Callable[[Iterable[pa.Array]], Iterator[pa.Array]],
    values: Column,
    result_type: str,
) -> Column:
    """Apply a generator to a string, binary or array column as an Arrow UDF, chunking the input to bound memory use.

    The generator runs once per task, so its setup is reused across chunks. It must yield one result array per chunk.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(
            chunk for batch in batches for chunk in iter_array_chunks(batch)
        )

    # Mark the UDF nondeterministic, or the optimiser inlines it into filters on its result and processes texts twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()(values)
