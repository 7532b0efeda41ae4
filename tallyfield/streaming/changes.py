"""Stateful processing that converts incoming rows into deltas for an aggregate.

A micro-batch reads state only for the respondents it contains, so its cost does not grow with the stream's history.
Each state entry covers a small range of interview sequence numbers to avoid one Python call per respondent.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SEQNOS_PER_STATE_ENTRY = 1_024
_STATE_BYTES_PER_FILLER = 256

PandasTransform = Callable[[pd.DataFrame], pd.DataFrame]


def _serialize_state(pdf: pd.DataFrame) -> bytes:
    return zlib.compress(pdf.to_numpy("<i8").tobytes(), zlib.Z_BEST_SPEED)


def _deserialize_state(state_bytes: bytes, columns: Sequence[str]) -> pd.DataFrame:
    """Deserialize the rows of a state entry. Entries written by an earlier version are uncompressed."""
    with suppress(zlib.error):
        state_bytes = zlib.decompress(state_bytes)
    return pd.DataFrame(
        np.frombuffer(state_bytes, "<i8").reshape(-1, len(columns)), columns=columns
    )


def compute_aggregate_deltas(
    df: DataFrame,
    deduplicate: PandasTransform,
    aggregate: PandasTransform,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Return a stream of deltas to ``sum_cols``, keyed by ``group_cols``. All columns must be non-null BIGINTs.

    ``deduplicate`` selects the rows to retain, such as the latest per respondent, and ``aggregate`` computes their
    contribution to the totals. Each task deduplicates locally first, which reduces hot keys before the shuffle.
    """
    input_cols = df.columns
    output_cols = [*group_cols, *sum_cols]

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_pdf = _deserialize_state(
            state.get[0] if state.exists else b"", input_cols
        )
        updated_pdf = reduce(
            lambda acc, pdf: deduplicate(pd.concat([acc, pdf[input_cols]])),
            batches,
            previous_pdf,
        )
        state.update((state_bytes := _serialize_state(updated_pdf),))
        yield aggregate(updated_pdf)[output_cols].assign(sign=1)
        if len(previous_pdf):
            yield aggregate(previous_pdf)[output_cols].assign(sign=-1)
        # A worker buffers updated state entries, regardless of their size, until it has a full batch of output rows.
        # Emit filler rows in proportion to the state size to force a flush every few megabytes.
        yield pd.DataFrame(
            0,
            range(1 + len(state_bytes) // _STATE_BYTES_PER_FILLER),
            [*output_cols, "sign"],
        )

    deduped_df = df.mapInPandas(lambda batches: map(deduplicate, batches), df.schema)
    grouped = deduped_df.withColumn(
        "entry", expr(f"seqno div {SEQNOS_PER_STATE_ENTRY}")
    ).groupBy("entry", "_state")
    schema = ", ".join(f"{column} long" for column in (*output_cols, "sign"))
    deltas_df = grouped.applyInPandasWithState(
        update_state, schema, "rows binary", "update", GroupStateTimeout.NoTimeout
    )
    return deltas_df.where("sign != 0").select(
        *group_cols, *((col("sign") * col(name)).alias(name) for name in sum_cols)
    )
