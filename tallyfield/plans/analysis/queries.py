"""Descriptive statistics over the input tables. Exact duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.answers import SMOKING_QUESTIONS
from tallyfield.operators.colocation import deduplicate_for_join
from tallyfield.plans.analysis import associations, indicators, lifestyle, paired
from tallyfield.plans.analysis.conditions import prevalence_from_exports
from tallyfield.plans.analysis.cube import health_cube
from tallyfield.plans.ingest.queries import restore_exports
from tallyfield.schema import HEALTH
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.tables import Inputs, read_distinct_interviews, read_table


def _read_distinct_tables(
    spark: SparkSession, inputs: Inputs, *table_names: str
) -> list[DataFrame]:
    return deduplicate_for_join(
        *[read_table(spark, inputs, name) for name in table_names]
    )


def health_trend_by_year(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute yearly trends in general, physical and mental health for each state."""
    interviews = read_distinct_interviews(spark, inputs, *HEALTH.answers)
    return indicators.health_trend(interviews)


def smoking_prevalence_ranking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank states by current smoking prevalence in each year, with standard errors."""
    interviews = read_distinct_interviews(spark, inputs, *SMOKING_QUESTIONS)
    return indicators.smoking_prevalence(interviews)


def state_difference_tests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Test each pair of states for significant differences in mean health, education and income."""
    interviews = read_distinct_interviews(spark, inputs, *indicators.COMPARED_MEASURES)
    return indicators.state_differences(interviews)


def prevention_state_versus_rest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each state's HIV testing, flu vaccination and seat belt use with the rest of the country, by year."""
    interviews = read_distinct_interviews(
        spark, inputs, *indicators.PREVENTION_QUESTIONS
    )
    return indicators.state_versus_rest(interviews)


def frequent_attempts_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare age, health and smoking between respondents with five or more contact attempts and those with fewer."""
    interviews = read_distinct_interviews(
        spark, inputs, "nattmpts", "age", "genhlth", "smoke100"
    )
    return indicators.compare_by_attempts(interviews)


def health_summary_cube(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute poor health and uninsured rates by state, year, sex and education, with all subtotals."""
    interviews = read_distinct_interviews(
        spark, inputs, "sex", "educa", "genhlth", "hlthpln1"
    )
    return health_cube(interviews)


def risk_factor_associations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the associations between seven behavioural and social factors and three health outcomes."""
    interviews = read_distinct_interviews(
        spark, inputs, *associations.RISK_FACTORS, *HEALTH.answers
    )
    return associations.factor_associations(interviews)


def answer_correlations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute pairwise correlations among eight ordinal health and social variables for each survey year."""
    interviews = read_distinct_interviews(
        spark, inputs, *associations.ORDINAL_QUESTIONS
    )
    return associations.correlations_by_year(interviews)


def lifestyle_risks_by_year(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute yearly risk ratios of poor health for four lifestyle risk factors, with confidence intervals."""
    return lifestyle.risk_ratios_by_year(
        read_distinct_interviews(spark, inputs, *lifestyle.QUESTIONS)
    )


def care_access_by_general_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute health care access rates by state and general health level."""
    return paired.care_access(
        *_read_distinct_tables(spark, inputs, "health_care", "health_status")
    )


def body_mass_by_smoking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute mean BMI and obesity rate for current, former and never smokers from mixed-unit measurements."""
    return paired.body_mass(
        *_read_distinct_tables(spark, inputs, "demographic", "tobacco_use")
    )


def smoking_odds_ratio_adjusted(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the odds ratio of poor health for smokers, both crude and adjusted for sex and education."""
    return paired.smoking_odds_ratios(
        *_read_distinct_tables(
            spark, inputs, "demographic", "health_status", "tobacco_use"
        )
    )
