"""State estimates from multiply imputed interviews, pooled by Rubin's rules (Rubin, 1987)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from tallyfield.functions.factors import SMOKING_LEVELS, Factor, build_factor
from tallyfield.functions.moments import Z_95
from tallyfield.operators.crosstabs import MISSING, LevelSpace, levels_column
from tallyfield.operators.imputation import ANY_BUT_LAST, impute
from tallyfield.operators.repeats import FINGERPRINT_COLUMNS, with_fingerprint
from tallyfield.operators.shaping import aggregate_rows, round_to_integers
from tallyfield.plans.learning.fitting import infer_factor
from tallyfield.plans.modelling.entities import harmonise_renamed_columns
from tallyfield.shared import checkpoint

# Questions asked of every respondent in every year. Follow-ups are excluded, as a blank there is not a missing answer.
IMPUTED_QUESTIONS = (
    *(
        "age",
        "sex",
        "marital",
        "educa",
        "employ",
        "children",
        "income2",
        "weight2",
        "height3",
    ),
    *("genhlth", "physhlth", "menthlth", "hlthpln1", "persdoc2", "medcost", "checkup1"),
    *("smoking", "usenow3", "hivtst6", "seatbelt"),
)

# Each measure is the share of interviews at the listed levels of a factor.
MEASURES = {
    "poor_health": ("genhlth", (3, 4)),
    "many_bad_physical_days": ("physhlth", (2,)),
    "many_bad_mental_days": ("menthlth", (2,)),
    "uninsured": ("hlthpln1", (1,)),
    "current_smoker": ("smoking", (SMOKING_LEVELS.index("current"),)),
    "former_smoker": ("smoking", (SMOKING_LEVELS.index("former"),)),
}


def _t_critical_95(inverse_dof: Column) -> Column:
    """Approximate the 97.5% quantile of Student's t from 1 / degrees of freedom, using a Cornish-Fisher expansion."""
    first_order = (Z_95**3 + Z_95) / 4
    second_order = (5 * Z_95**5 + 16 * Z_95**3 + 3 * Z_95) / 96
    return Z_95 + first_order * inverse_dof + second_order * inverse_dof**2


def pool_estimates(estimates: DataFrame, imputations: int) -> DataFrame:
    """Pool the ``yes`` / ``rows`` proportions per state and measure. ``imputation`` 0 is the observed data."""
    is_observed = col("imputation") == 0
    proportion = try_divide("yes", "rows")
    imputed_proportion = when(~is_observed, proportion)
    within_var = avg(
        imputed_proportion * (1 - imputed_proportion) / greatest("rows", lit(1))
    )
    between_var = (1 + 1 / imputations) * var_samp(imputed_proportion)
    pooled_df = estimates.groupBy("_state", "measure").agg(
        F.max("rows").alias("row_count"),
        (F.max("rows") - F.min("rows")).alias("imputed_rows"),
        F.max(when(is_observed, proportion)).alias("observed_share"),
        avg(imputed_proportion).alias("pooled_share"),
        sqrt(within_var + between_var).alias("standard_error"),
        coalesce(try_divide(between_var, within_var + between_var), lit(0.0)).alias(
            "nonresponse_variance_share"
        ),
    )
    margin_of_error = _t_critical_95(
        col("nonresponse_variance_share") ** 2 / (imputations - 1)
    ) * col("standard_error")
    low = col("pooled_share") - margin_of_error
    high = col("pooled_share") + margin_of_error
    return pooled_df.withColumns(
        {"ci_low": greatest(low, lit(0.0)), "ci_high": least(high, lit(1.0))}
    )


def _smoking_factor() -> Factor:
    """Build the smoking factor. Ever-smokers of unknown current status cannot be imputed to the last level, "never"."""
    status = build_factor("smoking")
    return Factor(
        coalesce(status.level, when(col("smoke100") == 1, ANY_BUT_LAST)), status.size
    )


def imputed_state_estimates(
    interviews: DataFrame, imputations: int = 5, tolerance: float = 0.25, seed: int = 0
) -> DataFrame:
    """Estimate health and smoking shares per state, jointly imputing blank, unknown, refused and unlisted answers.

    ``observed_share`` uses observed answers only. ``standard_error`` and the 95% confidence interval of
    ``pooled_share`` include the between-imputation variance, whose share of the total variance is
    ``nonresponse_variance_share``. Imputed answers never contradict observed ones. Imputation iterates until the
    change is below ``tolerance`` standard errors. Exact duplicate interviews are counted once.
    """
    if imputations < 2:
        raise ValueError("The spread between imputations needs at least two of them.")
    factors = {
        column: infer_factor(interviews, column) for column in ("_state", "survey_year")
    }
    factors |= {question: build_factor(question) for question in IMPUTED_QUESTIONS} | {
        "smoking": _smoking_factor()
    }
    encoded_df = harmonise_renamed_columns(with_fingerprint(interviews)).select(
        "_state", *FINGERPRINT_COLUMNS, levels_column(factors.values())
    )
    row_seed = xxhash64(lit(seed), *FINGERPRINT_COLUMNS).alias("seed")
    deduplicated_df = checkpoint(
        round_to_integers(encoded_df.distinct().select("_state", "levels", row_seed))
    )

    measure_questions = list(
        dict.fromkeys(question for question, _ in MEASURES.values())
    )
    imputed_df = impute(
        deduplicated_df,
        LevelSpace(factors),
        ["_state"],
        measure_questions,
        imputations,
        tolerance,
    )
    counts = {
        measure: {
            "yes": count_if(col(question).isin(*levels)),
            "rows": count_if(col(question) != MISSING),
        }
        for measure, (question, levels) in MEASURES.items()
    }
    return pool_estimates(
        aggregate_rows(imputed_df, ["_state", "imputation"], counts, "measure"),
        imputations,
    )
