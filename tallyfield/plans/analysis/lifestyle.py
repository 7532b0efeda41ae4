"""Associations between lifestyle risk factors and poor health outcomes, by survey year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, sqrt, try_divide

from tallyfield.functions import answers
from tallyfield.functions.answers import SMOKING_QUESTIONS, valid
from tallyfield.functions.moments import Z_95, sum_where
from tallyfield.schema import HEALTH

QUESTIONS = (
    *SMOKING_QUESTIONS,
    "usenow3",
    "seatbelt",
    "weight2",
    "height3",
    *HEALTH.answers,
)


def _risk_factor_flags() -> dict[str, Column]:
    return {
        "smoking": answers.is_smoker(),
        "smokeless_tobacco": valid("usenow3") <= 2,
        "not_always_belted": valid("seatbelt") > 1,
        "obesity": answers.body_mass_index() >= answers.OBESITY_BMI_THRESHOLD,
    }


def risk_ratios_by_year(interviews: DataFrame) -> DataFrame:
    """Compute the risk ratio and its 95% confidence interval for each year, risk factor and outcome.

    Rows with a null risk factor or outcome are excluded from that ratio only. The interval uses the Katz log
    method and requires at least one case in each group. Interviews are pre-aggregated by the few combinations
    of true, false and null flags, so only those counts are unpivoted.
    """
    risk_factors = _risk_factor_flags()
    outcomes = answers.bad_health_flags()
    counts = (
        interviews.withColumns(risk_factors | outcomes)
        .groupBy("survey_year", *risk_factors, *outcomes)
        .count()
    )
    factor_counts = counts.unpivot(
        ["survey_year", "count", *outcomes], list(risk_factors), "habit", "exposed"
    )
    cell_counts = factor_counts.unpivot(
        ["survey_year", "count", "habit", "exposed"],
        list(outcomes),
        "outcome",
        "is_case",
    )

    exposed = col("exposed")
    is_case = col("is_case")
    exposed_count = sum_where(exposed, "count")
    unexposed_count = sum_where(~exposed, "count")
    exposed_risk = try_divide(sum_where(exposed & is_case, "count"), exposed_count)
    unexposed_risk = try_divide(sum_where(~exposed & is_case, "count"), unexposed_count)
    risk_ratio = try_divide(exposed_risk, unexposed_risk)
    log_ratio_variance = try_divide(1 - exposed_risk, exposed_risk * exposed_count)
    log_ratio_variance += try_divide(
        1 - unexposed_risk, unexposed_risk * unexposed_count
    )
    error_factor = exp(Z_95 * sqrt(log_ratio_variance))
    return (
        cell_counts.dropna(subset=["exposed", "is_case"])
        .groupBy("survey_year", "habit", "outcome")
        .agg(
            exposed_count.alias("exposed_rows"),
            unexposed_count.alias("other_rows"),
            exposed_risk.alias("exposed_risk"),
            unexposed_risk.alias("other_risk"),
            risk_ratio.alias("risk_ratio"),
            (risk_ratio / error_factor).alias("ci_low"),
            (risk_ratio * error_factor).alias("ci_high"),
        )
    )
