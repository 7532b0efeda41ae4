"""Multiple imputation of categorical answers by chained equations (MICE; van Buuren, 2007).

Each answer is sampled from a linear probability model on all other answers. The models are fitted from crosstabs of
the imputed data, so one pass over the rows refits every model of every imputation. Each imputation uses its own
Poisson bootstrap weights, so that the between-imputation variance includes model uncertainty.

Random numbers are hashes of the row's ``seed`` column, so they are deterministic across task retries and partitionings.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ShortType, StructField, StructType

from tallyfield.operators.crosstabs import (
    MISSING,
    LevelSpace,
    iter_table_chunks,
    sum_over_chunks,
)

# Sentinel for a missing value that is known not to be its factor's last level.
ANY_BUT_LAST = MISSING - 1

_RIDGE_PENALTY = 5.0
_MAX_ITERATIONS = 60
# Added to a count before computing its standard error, so that noise in tiny cells does not block convergence.
_SMALL_CELL_THRESHOLD = 100
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def _uniform(seeds: np.ndarray, *stream_key: int) -> np.ndarray:
    """Return a uniform value in [0, 1) for each seed in the given random stream, using the SplitMix64 mixer."""
    mixed = seeds + np.random.SeedSequence(
        [len(stream_key), *stream_key]
    ).generate_state(1, np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> 31)) >> 11) / 2**53


def _sample_levels(
    scores: np.ndarray, uniform: np.ndarray, exclude_last: np.ndarray
) -> np.ndarray:
    """Sample one level per uniform value, with probability proportional to the positive scores in its column."""
    cumulative = np.cumsum(np.maximum(scores, 1e-9), axis=0)
    return (
        cumulative[:-1]
        <= uniform
        * np.where(exclude_last, cumulative[len(cumulative) - 2], cumulative[-1])
    ).sum(axis=0)


def _get_seeds(chunk: pa.Table) -> np.ndarray:
    return chunk["seed"].to_numpy().view(np.uint64)


class _ChainedEquations:
    """Conditional models for one imputation. With zero ``sweeps``, answers are sampled from marginal frequencies."""

    def __init__(
        self, space: LevelSpace, imputation_id: int, crosstab: np.ndarray, sweeps: int
    ):
        self.space = space
        self.number = imputation_id
        self.sweeps = sweeps
        self.frequencies = [crosstab.diagonal()[span, None] for span in space.spans]
        self.effects = (
            [self._regress(crosstab, span) for span in space.spans] if sweeps else None
        )

    def complete(self, levels: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return ``levels`` with every missing value imputed."""
        level_ids = levels + self.space.starts
        missing = levels <= MISSING
        # A row with a single missing value reaches its stationary distribution after one sweep.
        has_multiple_missing = missing.sum(axis=0) > 1
        missing_rows_by_factor = {
            factor: np.flatnonzero(mask)
            for factor, mask in enumerate(missing)
            if mask.any()
        }
        # Sweeps are numbered from the end, so a longer chain ends in the same draws once it has mixed.
        for remaining_sweeps in range(self.sweeps, -1, -1):
            is_initial = remaining_sweeps == self.sweeps
            for factor, rows in missing_rows_by_factor.items():
                rows = (
                    rows[has_multiple_missing[rows]]
                    if remaining_sweeps and not is_initial
                    else rows
                )
                scores = (
                    self.frequencies[factor]
                    if is_initial
                    else self._scores(factor, level_ids.take(rows, axis=1))
                )
                uniform = _uniform(seeds[rows], self.number, remaining_sweeps, factor)
                sampled_levels = _sample_levels(
                    scores, uniform, levels[factor, rows] == ANY_BUT_LAST
                )
                level_ids[factor, rows] = self.space.starts[factor] + sampled_levels
        return level_ids - self.space.starts

    def _scores(self, factor: int, level_ids: np.ndarray) -> np.ndarray:
        return sum(
            self.effects[factor].take(answers, axis=0) for answers in level_ids
        ).T.copy()

    def _regress(self, crosstab: np.ndarray, span: slice) -> np.ndarray:
        gram_matrix = crosstab.copy()
        gram_matrix[span, :] = 0
        targets = gram_matrix[:, span].copy()
        gram_matrix[:, span] = 0
        return np.linalg.solve(
            gram_matrix + _RIDGE_PENALTY * np.eye(self.space.size), targets
        ).astype(np.float32)


def _compute_imputed_crosstabs(
    df: DataFrame, space: LevelSpace, models: Sequence[_ChainedEquations]
) -> np.ndarray:
    def compute_chunk_crosstabs(chunk: pa.Table) -> np.ndarray:
        levels = space.levels(chunk)
        seeds = _get_seeds(chunk)
        crosstabs = []
        for model in models:
            weights = np.searchsorted(
                _POISSON_CDF, _uniform(seeds, model.number)
            ).astype(float)
            sampled = np.flatnonzero(weights)
            crosstabs.append(
                space.crosstab(
                    model.complete(levels.take(sampled, axis=1), seeds[sampled]),
                    weights[sampled],
                )
            )
        return np.stack(crosstabs)

    return sum_over_chunks(
        df.select("levels", "seed"),
        compute_chunk_crosstabs,
        (len(models), space.size, space.size),
    )


def _fit_until_converged(
    df: DataFrame,
    space: LevelSpace,
    observed: np.ndarray,
    targets: Sequence[str],
    num_imputations: int,
    tolerance: float,
) -> list[_ChainedEquations]:
    """Refit the models, adding one sweep per iteration, until the counts involving the target factors converge."""
    is_observed = observed.diagonal() > 0
    target_ids = np.r_[*(space.spans[space.names.index(name)] for name in targets)]
    models = [
        _ChainedEquations(space, i, observed, sweeps=0) for i in range(num_imputations)
    ]
    prev_counts = observed[target_ids]
    for iteration in range(1, _MAX_ITERATIONS + 1):
        crosstabs = _compute_imputed_crosstabs(df, space, models) * np.outer(
            is_observed, is_observed
        )
        models = [
            _ChainedEquations(space, i, crosstab, sweeps=iteration + 1)
            for i, crosstab in enumerate(crosstabs)
        ]
        counts = crosstabs[:, target_ids]
        deltas = counts - prev_counts
        # Imputations moving in different directions indicate between-imputation variance rather than drift.
        max_drift = tolerance * np.sqrt(
            counts.mean(axis=0) + _SMALL_CELL_THRESHOLD
        ) + 2 * deltas.std(axis=0)
        if (np.abs(deltas.mean(axis=0)) <= max_drift).all():
            return models
        prev_counts = counts
    raise ArithmeticError(
        f"The imputations did not settle to a tolerance of {tolerance} in {_MAX_ITERATIONS} passes."
    )


def impute(
    df: DataFrame,
    space: LevelSpace,
    keep_cols: Sequence[str],
    targets: Sequence[str],
    num_imputations: int,
    tolerance: float,
) -> DataFrame:
    """Return copies of ``keep_cols`` and the levels of the ``targets`` factors, indexed by ``imputation``.

    Copy 0 is the input. The others have no missing values, except in factors with no observed answers. ``df`` must hold
    the ``levels`` of ``space`` and a BIGINT ``seed``, and should be materialised, as each iteration reads it. Fitting
    stops once no crosstab count of a target drifts by more than ``tolerance`` standard errors, and raises
    ``ArithmeticError`` if it does not converge.
    """

    def count_observed(chunk: pa.Table) -> np.ndarray:
        return space.crosstab(space.levels(chunk).clip(MISSING))

    observed = sum_over_chunks(
        df.select("levels"), count_observed, (space.size, space.size)
    )
    models = _fit_until_converged(
        df, space, observed, targets, num_imputations, tolerance
    )
    has_observations = np.array(
        [[observed.diagonal()[span].any()] for span in space.spans]
    )

    def impute_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_table_chunks(batches):
            levels, seeds = space.levels(chunk), _get_seeds(chunk)
            passthrough = {name: chunk[name].combine_chunks() for name in keep_cols}
            imputed = (
                np.where(has_observations, model.complete(levels, seeds), MISSING)
                for model in models
            )
            for i, output_levels in enumerate([levels.clip(MISSING), *imputed]):
                answers = {
                    name: output_levels[space.names.index(name)] for name in targets
                }
                yield pa.record_batch(
                    {
                        **passthrough,
                        **answers,
                        "imputation": np.full(len(chunk), i, np.int16),
                    }
                )

    added_fields = [StructField(name, ShortType()) for name in (*targets, "imputation")]
    return df.mapInArrow(
        impute_batches, StructType([*df.select(*keep_cols).schema, *added_fields])
    )
