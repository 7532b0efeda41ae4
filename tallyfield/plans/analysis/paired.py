"""Cross-entity statistics. Duplicate respondent keys match many-to-many, computed by multiplying per-key counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from tallyfield.functions import answers
from tallyfield.functions.answers import valid
from tallyfield.operators.pairs import paired_means
from tallyfield.schema import KEY


def care_access(care: DataFrame, health: DataFrame) -> DataFrame:
    """Compute four health care access rates by state and general health level."""
    share_exprs = {
        "uninsured_share": answers.is_uninsured(),
        "no_doctor_share": valid("persdoc2") == 3,
        "cost_barrier_share": valid("medcost") == 1,
        "recent_checkup_share": answers.had_recent_checkup(),
    }
    return paired_means(
        health.filter(answers.is_valid("genhlth")), care, ["genhlth"], share_exprs
    )


def body_mass(demographic: DataFrame, tobacco: DataFrame) -> DataFrame:
    """Compute mean BMI and obesity rate by state and smoking status (current, former or never)."""
    bmi = col("index")
    bmi_df = demographic.withColumn("index", answers.body_mass_index()).filter(
        bmi.isNotNull()
    )
    smoking_status_df = tobacco.withColumn("smoking", answers.smoking_status()).dropna(
        subset=["smoking"]
    )
    mean_exprs = {
        "mean_index": bmi,
        "obese_share": bmi >= answers.OBESITY_BMI_THRESHOLD,
    }
    return paired_means(smoking_status_df, bmi_df, ["smoking"], mean_exprs)


def _count_flag_by_respondent(
    df: DataFrame, flag: Column, true_alias: str, false_alias: str
) -> DataFrame:
    return (
        df.filter(flag.isNotNull())
        .groupBy(*KEY)
        .agg(count_if(flag).alias(true_alias), count_if(~flag).alias(false_alias))
    )


def smoking_odds_ratios(
    demographic: DataFrame, health: DataFrame, tobacco: DataFrame
) -> DataFrame:
    """Compute each state's crude and adjusted odds ratios of poor health for smokers.

    The adjusted ratio is the Mantel-Haenszel estimate, stratified by sex and education.
    """
    contingency_cells = {
        "a": ("poor", "smokers"),
        "b": ("well", "smokers"),
        "c": ("poor", "others"),
        "d": ("well", "others"),
    }
    strata = (
        demographic.filter(answers.is_valid("sex") & answers.is_valid("educa"))
        .groupBy(*KEY, "sex", "educa")
        .count()
        .join(
            _count_flag_by_respondent(
                health, answers.has_poor_health(), "poor", "well"
            ),
            list(KEY),
        )
        .join(
            _count_flag_by_respondent(
                tobacco, answers.is_smoker(), "smokers", "others"
            ),
            list(KEY),
        )
        .groupBy("_state", "sex", "educa")
        .agg(
            *[
                F.sum(col("count") * col(outcome) * col(exposure)).alias(cell)
                for cell, (outcome, exposure) in contingency_cells.items()
            ]
        )
    )
    stratum_size = sum(col(cell) for cell in contingency_cells)
    a, b, c, d = (col(cell).cast("double") for cell in contingency_cells)
    return strata.groupBy("_state").agg(
        F.sum(stratum_size).alias("record_count"),
        try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias("crude_odds_ratio"),
        try_divide(F.sum(a * d / stratum_size), F.sum(b * c / stratum_size)).alias(
            "adjusted_odds_ratio"
        ),
    )
