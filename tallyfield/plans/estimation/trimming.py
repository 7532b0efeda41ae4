"""Estimate plausible body weight ranges by iterative outlier removal (sigma clipping)."""

import pandas as pd
from pyspark.sql import DataFrame

from tallyfield.functions.answers import is_valid
from tallyfield.operators.summaries import histogram
from tallyfield.plans.estimation.profiles import reported_weight_pounds

_RESULT_SCHEMA = (
    "_state long, sex long, rounds long, removed_rows long, kept_rows long, "
    "min_pounds long, max_pounds long, mean_pounds double"
)


def _drop_outliers(counts: dict[int, int], max_stddevs: int) -> dict[int, int]:
    """Keep values within ``max_stddevs`` sample standard deviations of the mean, using integers for an exact cutoff."""
    n = sum(counts.values())
    total = sum(value * count for value, count in counts.items())
    sum_squares = sum(value * value * count for value, count in counts.items())
    threshold = max_stddevs**2 * n * (n * sum_squares - total**2)
    return {
        value: count
        for value, count in counts.items()
        if (n * value - total) ** 2 * (n - 1) <= threshold
    }


def trim_weights(demographic: DataFrame, max_stddevs: int = 3) -> DataFrame:
    """Trim weight outliers per state and sex, returning iteration and row counts and the remaining range and mean.

    Rows are aggregated into a weight histogram once, so each task iterates over at most 8,999 counts per group.
    """

    def trim(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        counts, num_iterations = (
            dict(zip(pdf["pounds"].tolist(), pdf["rows"].tolist())),
            0,
        )
        while len(inliers := _drop_outliers(counts, max_stddevs)) < len(counts):
            counts, num_iterations = inliers, num_iterations + 1
        n = sum(counts.values())
        mean = sum(value * count for value, count in counts.items()) / n
        return pd.DataFrame(
            [
                (
                    *group_key,
                    num_iterations,
                    pdf["rows"].sum() - n,
                    n,
                    min(counts),
                    max(counts),
                    mean,
                )
            ]
        )

    valid_df = demographic.where(is_valid("sex")).withColumn(
        "pounds", reported_weight_pounds()
    )
    return (
        histogram(valid_df, ["_state", "sex"], "pounds")
        .groupBy("_state", "sex")
        .applyInPandas(trim, _RESULT_SCHEMA)
    )
