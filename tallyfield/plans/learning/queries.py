"""Machine learning queries over the input tables. Exact duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.answers import SMOKING_QUESTIONS
from tallyfield.plans.learning import plausibility, predictions, regressions
from tallyfield.plans.learning.pooled_estimates import imputed_state_estimates
from tallyfield.plans.learning.segments import segment_health
from tallyfield.sources.tables import Inputs, read_distinct_interviews, read_table


def fit_poor_health_odds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate adjusted odds ratios of poor health for smoking, insurance and sociodemographic factors."""
    interviews = read_distinct_interviews(
        spark, inputs, *regressions.POOR_HEALTH_QUESTIONS
    )
    return regressions.poor_health_odds(interviews)


def fit_mental_days_by_state(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Regress poor mental health days on smoking, income and poor physical health days for each state."""
    interviews = read_distinct_interviews(
        spark, inputs, *regressions.MENTAL_DAYS_QUESTIONS
    )
    return regressions.mental_days_by_state(interviews)


def predict_current_smoker(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict the smoking probability of each respondent after 2013, training on the years through 2013."""
    interviews = read_distinct_interviews(
        spark, inputs, *predictions.SMOKER_FEATURES, *SMOKING_QUESTIONS
    )
    return predictions.score_smokers(interviews)


def impute_missing_income(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute null, unknown and refused income brackets, using a 20% holdout set for validation."""
    return predictions.impute_income(read_table(spark, inputs, "demographic"))


def cluster_health_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster respondents into five segments by general, physical and mental health."""
    return segment_health(read_table(spark, inputs, "health_status").distinct())


def multiply_imputed_state_estimates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate health and smoking rates per state, with standard errors that include imputation uncertainty."""
    return imputed_state_estimates(read_table(spark, inputs, "interviews"))
