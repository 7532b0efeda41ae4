"""Estimation, sampling and weighting queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.answers import SMOKING_QUESTIONS
from tallyfield.plans.estimation import like_for_like, profiles
from tallyfield.plans.estimation.bootstrap import smoking_intervals
from tallyfield.plans.estimation.linking import link_cases
from tallyfield.plans.estimation.raking import rake
from tallyfield.plans.estimation.samples import write_sample_tables
from tallyfield.plans.estimation.trimming import trim_weights
from tallyfield.plans.reports.inputs import prepare_report_inputs
from tallyfield.schema import ANSWER_ENTITIES, HEALTH, TOBACCO
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.tables import (
    Inputs,
    read_distinct_interviews,
    read_entities,
    read_table,
)

_SAMPLE_COLUMNS = {
    "demographic": "demographic_rows",
    "health_status": "health_rows",
    "health_care": "care_rows",
    "tobacco_use": "tobacco_rows",
}


def approx_key_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct identifier counts in staging, as a cheap precursor to the exact key checks."""
    return profiles.estimate_key_counts(read_table(spark, inputs, "interviews"))


def approx_body_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute seven percentiles of weight and height per state to help identify implausible values."""
    return profiles.body_percentiles(read_table(spark, inputs, "demographic"))


def approx_frequent_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the combinations of demographic answers that occur in at least 0.5% of rows."""
    return profiles.frequent_profiles(read_table(spark, inputs, "demographic"))


def sample_respondents_by_state(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the entity rows of a 10% random sample stratified by state, and return the sampled respondents."""
    tables = read_entities(spark, inputs, ANSWER_ENTITIES)
    return write_sample_tables(
        Warehouse.fresh(spark).modelled, tables
    ).withColumnsRenamed(_SAMPLE_COLUMNS)


def bootstrap_smoking_intervals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report smoking by general health, with bootstrap standard errors and 95% confidence intervals."""
    return smoking_intervals(
        *prepare_report_inputs(read_entities(spark, inputs, [HEALTH, TOBACCO])).values()
    )


def rake_state_weights(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute raking weights that match each state to the nationwide distributions of sex, education and income."""
    return rake(read_table(spark, inputs, "demographic"))


def raked_poor_health_by_state(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each state's share of respondents in poor health before and after raking to nationwide margins."""
    health = read_table(spark, inputs, "health_status").distinct()
    return like_for_like.weighted_poor_health(rake_state_weights(spark, inputs), health)


def age_adjusted_smoking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each state's yearly smoking rate, both crude and adjusted to the nationwide age distribution."""
    interviews = read_distinct_interviews(spark, inputs, "age", *SMOKING_QUESTIONS)
    return like_for_like.age_adjusted_smoking_rates(interviews)


def trim_weight_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate a plausible body weight range per state and sex by iteratively removing outliers."""
    return trim_weights(read_table(spark, inputs, "demographic"))


def link_repeat_interviews(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group interviews into cases linked by either candidate key, ``seqno`` or ``_psu``."""
    return link_cases(read_table(spark, inputs, "interviews"))
