"""Models that score every row, including rows with blank or special answers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit

from tallyfield.functions.answers import ANSWER_RANGES, is_smoker, valid
from tallyfield.functions.factors import build_factor
from tallyfield.functions.recodes import to_integer
from tallyfield.plans.learning.fitting import fit_additive_score, infer_factor
from tallyfield.schema import DEMOGRAPHIC

SMOKER_FEATURES = (
    "age",
    "sex",
    "marital",
    "educa",
    "income2",
    "genhlth",
    "hlthpln1",
    "medcost",
)


def score_smokers(interviews: DataFrame, last_training_year: int = 2013) -> DataFrame:
    """Train a smoker classifier without tobacco features through ``last_training_year``, and score later years."""
    is_training = col("survey_year") <= last_training_year
    factors = {question: build_factor(question) for question in SMOKER_FEATURES}
    log_odds = coalesce(
        fit_additive_score(
            interviews.filter(is_training), factors, is_smoker(), "binomial"
        ),
        lit(0.0),
    )
    return interviews.filter(~is_training).select(
        *("seqno", "_state", "survey_year"),
        is_smoker().alias("is_smoker"),
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def impute_income(demographic: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Predict each distinct row's income bracket from its state and other answers, and impute missing brackets.

    Respondents whose ``seqno`` is a multiple of ``holdout_modulus`` form a holdout set (``withheld``). They are
    excluded from training but still scored, so their known brackets can be used to evaluate the predictions.
    """
    known_income = valid("income2")
    is_holdout = col("seqno") % holdout_modulus == 0
    factors = {
        question: build_factor(question)
        for question in DEMOGRAPHIC.answers
        if question != "income2"
    }
    state_factor = infer_factor(demographic, "_state")
    deduplicated_df = demographic.distinct()
    score = fit_additive_score(
        deduplicated_df.filter(~is_holdout),
        {"_state": state_factor, **factors},
        known_income,
        "gaussian",
    )
    min_bracket, max_bracket = ANSWER_RANGES["income2"]
    bracket = to_integer(coalesce(score, lit((min_bracket + max_bracket) / 2)))
    return deduplicated_df.select(
        *("seqno", "_state", "income2"),
        is_holdout.alias("withheld"),
        known_income.isNull().alias("imputed"),
        least(greatest(bracket, lit(min_bracket)), lit(max_bracket)).alias(
            "predicted_income2"
        ),
    ).withColumn("filled_income2", coalesce(known_income, "predicted_income2"))
