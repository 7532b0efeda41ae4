"""Regression models that return their fitted coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit

from tallyfield.functions.answers import (
    SMOKING_QUESTIONS,
    has_poor_health,
    is_smoker,
    is_uninsured,
    valid,
)
from tallyfield.operators.least_squares import fit_least_squares_by_group
from tallyfield.operators.shaping import aggregate_rows
from tallyfield.plans.learning.fitting import fit_cells, aggregate_weighted_cells

MIN_ROWS_PER_STATE = 30

# Input columns required by each model.
POOR_HEALTH_QUESTIONS = (
    "genhlth",
    "sex",
    "hlthpln1",
    "age",
    "educa",
    "income2",
    *SMOKING_QUESTIONS,
)
MENTAL_DAYS_QUESTIONS = ("menthlth", "income2", "physhlth", *SMOKING_QUESTIONS)


def poor_health_odds(interviews: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood logistic regression of poor health and return each term's log odds and odds ratio."""
    features = {
        "smoker": is_smoker(),
        "female": valid("sex") == 2,
        "uninsured": is_uninsured(),
        **{question: valid(question) for question in ("age", "educa", "income2")},
    }
    cells_df = aggregate_weighted_cells(interviews, features, has_poor_health())
    terms = ["intercept", *features]
    coefficients = (
        [None] * len(terms)
        if cells_df.isEmpty()
        else fit_cells(cells_df, list(features), "binomial")
    )
    aggs_by_term = {
        term: {
            "row_count": coalesce(F.sum("rows"), lit(0)),
            "coefficient": lit(coefficient).cast("double"),
        }
        for term, coefficient in zip(terms, coefficients)
    }
    return aggregate_rows(cells_df, [], aggs_by_term, "term").withColumn(
        "odds_ratio", exp("coefficient")
    )


def mental_days_by_state(interviews: DataFrame) -> DataFrame:
    """Fit per-state least-squares models of poor mental health days on smoking, income and physical health days."""
    features = {
        "smoker_effect": is_smoker(),
        "income_effect": valid("income2"),
        "physical_effect": valid("physhlth"),
    }
    training_df = interviews.withColumns({**features, "days": valid("menthlth")})
    return fit_least_squares_by_group(
        training_df, ["_state"], "days", list(features), MIN_ROWS_PER_STATE
    )
