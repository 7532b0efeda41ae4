"""Grouped ordinary least squares (OLS) regression in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, try_divide, when

from tallyfield.functions.moments import comoment

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def _name(row: int, column: int) -> str:
    return f"_cell_{min(row, column)}_{max(row, column)}"


def _cell(row: int, column: int) -> Column:
    return col(_name(row, column))


def _sweep_cell(row: int, column: int, pivot: int) -> Column:
    """Return one cell of a symmetric matrix after applying Beaton's sweep operator to ``pivot``."""
    if row == column == pivot:
        return try_divide(lit(-1.0), _cell(pivot, pivot))
    if pivot in (row, column):
        return try_divide(_cell(row, column), _cell(pivot, pivot))
    return _cell(row, column) - try_divide(
        _cell(row, pivot) * _cell(pivot, column), _cell(pivot, pivot)
    )


def fit_least_squares_by_group(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    features: Sequence[str],
    min_rows: int = 2,
) -> DataFrame:
    """Fit OLS per group, returning ``row_count``, ``intercept``, a coefficient named for each feature and ``r_squared``.

    Rows with a null feature or target are dropped. The fit is null for a group with too few rows, a constant target or
    collinear features. Only sums are shuffled, so groups can be of any size.
    """
    values = [col(name).cast("double") for name in (*features, target)]
    target_idx = len(features)
    cells = list(combinations_with_replacement(range(target_idx + 1), 2))

    def compute_comoment(row: int, column: int) -> Column:
        return comoment(
            count("*"),
            F.sum(values[row]),
            F.sum(values[column]),
            F.sum(values[row] * values[column]),
        )

    fits_df = (
        df.dropna(subset=[*features, target])
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            (
                (count("*") >= min_rows)
                & (compute_comoment(target_idx, target_idx) > 0)
            ).alias("_solvable"),
            array(*[avg(value) for value in values]).alias("_means"),
            array(*[compute_comoment(i, i) for i in range(target_idx + 1)]).alias(
                "_spreads"
            ),
            *[compute_comoment(*cell).alias(_name(*cell)) for cell in cells],
        )
    )
    means = col("_means")
    sums_of_squares = col("_spreads")
    for pivot in range(target_idx):
        solvable = col("_solvable") & (
            _cell(pivot, pivot) > _COLLINEARITY_TOLERANCE * sums_of_squares[pivot]
        )
        fits_df = fits_df.withColumns(
            {
                "_solvable": solvable,
                **{_name(*cell): _sweep_cell(*cell, pivot) for cell in cells},
            }
        )
    results = {
        "intercept": means[target_idx]
        - sum(_cell(i, target_idx) * means[i] for i in range(target_idx)),
        **{name: _cell(i, target_idx) for i, name in enumerate(features)},
        "r_squared": 1
        - try_divide(_cell(target_idx, target_idx), sums_of_squares[target_idx]),
    }
    result_cols = [
        when(col("_solvable"), value).alias(name) for name, value in results.items()
    ]
    return fits_df.select(*by, "row_count", *result_cols)
