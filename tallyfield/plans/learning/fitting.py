"""Generalised linear models on coded answers.

Rows with identical features are aggregated into one weighted cell before being passed to MLlib. The fit is the same,
but each iteration scans a table that scales with the number of code combinations rather than the row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, get, lit

from tallyfield.functions.factors import Factor, observed_levels, categorical_factor
from tallyfield.shared import cached, checkpoint

# Minimal regularisation to make the solution unique, since each factor's one-hot indicators sum to 1.
_RIDGE_PENALTY = 1e-3


def infer_factor(df: DataFrame, column: str) -> Factor:
    """Build a factor with one level per distinct column value, plus a final level for null."""
    return categorical_factor(
        col(column), [value for (value,) in observed_levels(df.select(column))]
    ).or_other()


def aggregate_weighted_cells(
    df: DataFrame, features: Mapping[str, Column], target: Column
) -> DataFrame:
    """Compute the mean target (``label``) and count (``rows``) per feature combination, dropping rows with nulls."""
    complete_df = df.select(
        *[value.alias(name) for name, value in features.items()], target.alias("label")
    ).dropna()
    label = avg(col("label").cast("double")).alias("label")
    return checkpoint(
        complete_df.groupBy(*features).agg(label, count("*").alias("rows"))
    )


def fit_cells(
    cells: DataFrame,
    feature_columns: Sequence[str],
    family: str,
    ridge_penalty: float = 0.0,
    tolerance: float = 1e-9,
) -> list[float]:
    """Fit a weighted GLM and return the intercept followed by the feature coefficients."""
    features_df = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(cells)
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="rows", regParam=ridge_penalty, tol=tolerance
    )
    with cached(features_df.select("features", "label", "rows")) as training_df:
        model = estimator.fit(training_df)
    return [model.intercept, *model.coefficients.tolist()]


def fit_additive_score(
    df: DataFrame, factors: Mapping[str, Factor], target: Column, family: str
) -> Column:
    """Fit one coefficient per factor level, treating missing as its own level, and return the linear predictor.

    The result is a column expression, so scoring needs no model or join. It is null if there is no training data.
    """
    levels = {name: factor.or_other().level for name, factor in factors.items()}
    cells = aggregate_weighted_cells(df, levels, target)
    if cells.isEmpty():
        return lit(None).cast("double")
    for name, factor in factors.items():
        cells = cells.withMetadata(
            name, {"ml_attr": {"type": "nominal", "num_vals": factor.size + 1}}
        )
    indicators = [f"{name}_indicators" for name in factors]
    encoded_df = (
        OneHotEncoder(inputCols=list(factors), outputCols=indicators, dropLast=False)
        .fit(cells)
        .transform(cells)
    )
    fitted_params = fit_cells(
        encoded_df, indicators, family, _RIDGE_PENALTY, tolerance=1e-3
    )
    # The trailing digits depend on task completion order. Round them off so that scores are reproducible.
    intercept, *coefficients = (round(value, 6) for value in fitted_params)
    score = lit(intercept)
    for name, factor in factors.items():
        factor_coefficients = coefficients[: factor.size + 1]
        coefficients = coefficients[factor.size + 1 :]
        score += get(lit(factor_coefficients), levels[name])
    return score
