"""Bootstrap standard errors and confidence intervals for the smoking reports."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyfield.operators.shaping import without_codes
from tallyfield.plans.reports.views import EXCLUDED_CODES
from tallyfield.schema import KEY


def _count_pairs_by_code(
    answers: DataFrame, tobacco: DataFrame, question: str
) -> DataFrame:
    left = answers.groupBy(*KEY, question).agg(count("*").alias("left_rows"))
    right = tobacco.groupBy(*KEY, "smokday2").agg(count("*").alias("right_rows"))
    pair_count = F.sum(col("left_rows") * col("right_rows")).alias("pairs")
    return (
        left.join(right, list(KEY))
        .groupBy("_state", question, "smokday2")
        .agg(pair_count)
    )


def smoking_intervals(
    answers: DataFrame,
    tobacco: DataFrame,
    question: str = "genhlth",
    num_resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Compute the mean smoking-frequency code per state and answer, with its bootstrap standard error and 95% CI.

    Sampling n pairs with replacement is equivalent to one multinomial draw from the counts per code, so each task
    resamples only a few counts regardless of group size.
    """

    def bootstrap_group(group_key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        counts_pdf = counts_pdf.sort_values("smokday2")
        codes = counts_pdf["smokday2"].to_numpy(float)
        pair_counts = counts_pdf["pairs"].to_numpy()
        total = pair_counts.sum()
        rng = np.random.default_rng([int(part) % 2**64 for part in (seed, *group_key)])
        means = (
            rng.multinomial(total, pair_counts / total, num_resamples) @ codes / total
        )
        ci_low, ci_high = np.percentile(means, [2.5, 97.5])
        return pd.DataFrame(
            [
                (
                    *group_key,
                    total,
                    pair_counts @ codes / total,
                    means.std(ddof=1),
                    ci_low,
                    ci_high,
                )
            ]
        )

    counts = _count_pairs_by_code(
        without_codes(answers, {question: EXCLUDED_CODES[question]}), tobacco, question
    )
    return counts.groupBy("_state", question).applyInPandas(
        bootstrap_group,
        f"_state long, {question} long, pair_count long, average_smokday2 double, "
        "standard_error double, ci_low double, ci_high double",
    )
