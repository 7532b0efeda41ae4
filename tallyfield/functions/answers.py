"""Expressions that decode survey answers. Each evaluates to null when the interview lacks the required data."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tallyfield.functions import recodes

# Inclusive range of valid answer codes for each question.
ANSWER_RANGES = {
    "age": (18, 99),
    "sex": (1, 2),
    "marital": (1, 6),
    "educa": (1, 6),
    "employ": (1, 8),
    "children": (1, 20),
    "income2": (1, 8),
    "genhlth": (1, 5),
    "physhlth": (1, 30),
    "menthlth": (1, 30),
    "poorhlth": (1, 30),
    "hlthpln1": (1, 2),
    "persdoc2": (1, 3),
    "medcost": (1, 2),
    "smoke100": (1, 2),
    "smokday2": (1, 3),
    "usenow3": (1, 3),
    "hivtst6": (1, 2),
    "flushot6": (1, 2),
    "seatbelt": (1, 5),
}

# Count questions encode "none" as 88.
COUNT_QUESTIONS = ("children", "physhlth", "menthlth", "poorhlth")
NONE_CODE = 88

# Smoking status is derived from these two questions.
SMOKING_QUESTIONS = ("smoke100", "smokday2")

PLAUSIBLE_WEIGHT_RANGE_LBS = (50, 700)
PLAUSIBLE_HEIGHT_RANGE_INCHES = (36, 95)
UNHEALTHY_DAYS_THRESHOLD = 14

# BMI = factor * pounds / inches^2.
BMI_IMPERIAL_FACTOR = 703
OBESITY_BMI_THRESHOLD = 30


def valid(question: str) -> Column:
    """Return the numeric answer, mapping "none" to 0 and other sentinel or out-of-range codes to null."""
    code = col(question)
    answer = when(code.between(*ANSWER_RANGES[question]), code)
    return answer.when(code == NONE_CODE, 0) if question in COUNT_QUESTIONS else answer


def is_valid(question: str) -> Column:
    """Check whether ``valid`` is non-null, in a form that supports Parquet predicate pushdown."""
    code = col(question)
    in_range = code.between(*ANSWER_RANGES[question])
    return in_range | (code == NONE_CODE) if question in COUNT_QUESTIONS else in_range


def smoking_status() -> Column:
    """Classify smoking status as 'current', 'former' or 'never'."""
    ever_smoked = col("smoke100")
    frequency = col("smokday2")
    return (
        when((ever_smoked == 1) & frequency.isin(1, 2), "current")
        .when((ever_smoked == 1) & (frequency == 3), "former")
        .when(ever_smoked == 2, "never")
    )


def is_smoker() -> Column:
    """Check whether the respondent currently smokes, daily or occasionally."""
    return smoking_status() == "current"


def has_poor_health() -> Column:
    """Check whether general health is at one of the two worst levels of its five-point scale."""
    return valid("genhlth") >= 4


def bad_health_flags() -> dict[str, Column]:
    """Return a flag per health question: poor general health, or unhealthy days at or above the threshold."""
    return {
        "genhlth": has_poor_health(),
        **{
            question: valid(question) >= UNHEALTHY_DAYS_THRESHOLD
            for question in ("physhlth", "menthlth")
        },
    }


def body_mass_index() -> Column:
    """Compute BMI from metric or imperial weight and height; null if either is implausible."""
    height = col("height3")
    pounds = recodes.pounds(col("weight2"))
    inches = recodes.inches(height)
    has_unit = recodes.is_imperial_height(height) | recodes.is_metric(height)
    is_plausible = (
        has_unit
        & pounds.between(*PLAUSIBLE_WEIGHT_RANGE_LBS)
        & inches.between(*PLAUSIBLE_HEIGHT_RANGE_INCHES)
    )
    return when(is_plausible, BMI_IMPERIAL_FACTOR * pounds / (inches * inches))


def is_uninsured() -> Column:
    """Check whether the respondent has no health plan."""
    return valid("hlthpln1") == 2


def had_recent_checkup() -> Column:
    """Check whether the last check-up was within a year. Code 8 ("never had one") is a valid answer."""
    checkup = col("checkup1")
    return when(checkup.isin(1, 2, 3, 4, 8), checkup == 1)
