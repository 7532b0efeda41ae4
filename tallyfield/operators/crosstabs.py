"""Compute all pairwise crosstabs of many categorical answers in one pass.

Exploding each row into answer pairs would multiply the data several hundred times. Instead, each task counts pairs
locally with NumPy, and only the partial counts are shuffled.

Each row's answers are stored in a single array column, ``levels``, which NumPy can read without conversion.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit

from tallyfield.functions.factors import Factor
from tallyfield.functions.wide import without_whole_stage_codegen

MISSING = -1

# Large enough to amortise NumPy call overhead, and small enough to use only a few megabytes.
_CHUNK_ROWS = 50_000
# The crosstab of two factor groups of this size still fits in the CPU cache.
_MAX_COMBINATIONS = 200


def levels_column(factors: Iterable[Factor]) -> Column:
    """Build the ``levels`` array column from each factor's level, using ``MISSING`` for nulls."""
    levels = array(
        *[coalesce(factor.level, lit(MISSING)).cast("short") for factor in factors]
    )
    return without_whole_stage_codegen(levels.cast("array<short>")).alias("levels")


class _FactorGroup(NamedTuple):
    """Adjacent factors that are counted jointly by their combination of levels."""

    factors: slice
    levels: slice
    shape: tuple[int, ...]

    def combinations_of(self, levels: np.ndarray) -> np.ndarray:
        return np.ravel_multi_index(levels[self.factors], self.shape, mode="wrap")

    def indicators(self) -> np.ndarray:
        """Return one row of one-hot encoded levels per combination. Each factor's last index is ``MISSING``."""
        level_indices = np.indices(self.shape).reshape(len(self.shape), -1)
        return np.hstack(
            [
                np.eye(size)[indices, :-1]
                for size, indices in zip(self.shape, level_indices)
            ]
        )


class LevelSpace:
    """Assigns consecutive indices to the levels of several factors; ``spans`` holds each factor's index range."""

    def __init__(self, factors: Mapping[str, Factor]):
        sizes = [factor.size for factor in factors.values()]
        bounds = [0, *accumulate(sizes)]
        self.names = list(factors)
        self.size = bounds[-1]
        self.spans = [slice(start, end) for start, end in pairwise(bounds)]
        self.starts = np.array(bounds[:-1], np.int16)[:, None]

        self._bundles, first = [], 0
        cardinalities = [size + 1 for size in sizes]
        for end in range(1, len(sizes) + 1):
            if (
                end == len(sizes)
                or math.prod(cardinalities[first : end + 1]) > _MAX_COMBINATIONS
            ):
                levels = slice(bounds[first], bounds[end])
                self._bundles.append(
                    _FactorGroup(
                        slice(first, end), levels, tuple(cardinalities[first:end])
                    )
                )
                first = end

    def levels(self, chunk: pa.Table) -> np.ndarray:
        """Return the chunk's ``levels`` as a matrix with one row per factor."""
        flat = chunk["levels"].combine_chunks().flatten().to_numpy()
        return np.ascontiguousarray(flat.reshape(len(chunk), len(self.names)).T)

    def crosstab(
        self, levels: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the rows containing each pair of levels. The diagonal holds each level's marginal count."""
        table = np.zeros((self.size, self.size))
        encoded = [
            (group.levels, group.combinations_of(levels), group.indicators())
            for group in self._bundles
        ]
        for (span_a, codes_a, onehot_a), (
            span_b,
            codes_b,
            onehot_b,
        ) in combinations_with_replacement(encoded, 2):
            counts = np.bincount(
                codes_a * len(onehot_b) + codes_b,
                weights,
                len(onehot_a) * len(onehot_b),
            )
            table[span_a, span_b] = (
                onehot_a.T @ counts.reshape(len(onehot_a), len(onehot_b)) @ onehot_b
            )
            table[span_b, span_a] = table[span_a, span_b].T
        return table


def iter_table_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's Arrow batches into chunks sized for efficient NumPy processing."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def sum_over_chunks(
    df: DataFrame, count: Callable[[pa.Table], np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    """Sum ``count`` over all chunks of a DataFrame. The data collected to the driver is bounded by ``shape``."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count, iter_table_chunks(batches)), np.zeros(shape)).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "amount": total[cells]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, amount double")
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return result


def compute_level_crosstab(rows: DataFrame, space: LevelSpace) -> np.ndarray:
    """Compute ``LevelSpace.crosstab`` over all rows of a DataFrame."""
    shape = (space.size, space.size)
    return sum_over_chunks(
        rows.select("levels"), lambda chunk: space.crosstab(space.levels(chunk)), shape
    )
