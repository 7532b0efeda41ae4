"""Basic projection, filter, sort, union and join queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfield.operators.joins import filter_by_cohort, join_respondents
from tallyfield.operators.ranking import first_n_rows
from tallyfield.operators.shaping import filter_by_states, without_codes
from tallyfield.plans.estimation.profiles import reported_weight_pounds
from tallyfield.plans.modelling.entities import (
    harmonise_renamed_columns,
    union_entities,
)
from tallyfield.plans.reports.views import EXCLUDED_CODES
from tallyfield.schema import ENTITIES, HEALTH, KEY, TOBACCO
from tallyfield.sources.tables import Inputs, read_table


def project_columns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Select the health columns from the staged interviews and give them readable names."""
    health = read_table(spark, inputs, "interviews").select(*HEALTH.columns)
    return health.toDF(
        "seqno", "state", "general_health", "physical_days", "mental_days"
    )


def filter_state(spark: SparkSession, inputs: Inputs, state: int = 25) -> DataFrame:
    """Return all staged interviews for the given state."""
    return filter_by_states(read_table(spark, inputs, "interviews"), [state])


def filter_compare(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return interviews with five or more contact attempts where the respondent has ever smoked."""
    interviews = read_table(spark, inputs, "interviews").select(
        "seqno", "_state", "nattmpts", "smoke100"
    )
    return interviews.filter((col("nattmpts") >= 5) & (col("smoke100") == 1))


def exclude_codes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Drop health rows where any answer is null or a sentinel code excluded from reports."""
    sentinel_codes = {column: EXCLUDED_CODES[column] for column in HEALTH.answers}
    return without_codes(read_table(spark, inputs, "health_status"), sentinel_codes)


def filter_null(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the key and year of interviews where general health is null."""
    null_health_df = read_table(spark, inputs, "interviews").filter(
        col("genhlth").isNull()
    )
    return null_health_df.select("seqno", "_state", "survey_year")


def split_entities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split each staged interview into its five entity rows, without casting or deduplication."""
    interviews = harmonise_renamed_columns(read_table(spark, inputs, "interviews"))
    return union_entities(
        {entity: interviews.select(*entity.columns) for entity in ENTITIES}
    )


def union_renamed_column(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return employment answers for all years in one column, handling the 2013 column rename."""
    return harmonise_renamed_columns(read_table(spark, inputs, "interviews")).select(
        "seqno", "_state", "survey_year", "employ"
    )


def distinct_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the demographic entity with exact duplicates removed."""
    return read_table(spark, inputs, "demographic").distinct()


def preview_limit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a deterministic 12-row preview of the tobacco entity."""
    return first_n_rows(read_table(spark, inputs, "tobacco_use"), 12)


def order_by(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sort all health rows by general health.

    The respondent key breaks ties to avoid skew: sorting on five codes alone would produce five huge partitions.
    """
    return read_table(spark, inputs, "health_status").orderBy(
        "genhlth", *KEY, "physhlth", "menthlth"
    )


def top_k(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the 20 demographic rows with the lowest reported weight, converting kilograms to pounds for ranking."""
    weight_df = read_table(spark, inputs, "demographic").withColumn(
        "pounds", reported_weight_pounds()
    )
    return first_n_rows(weight_df.dropna(subset=["pounds"]), 20, ["pounds"]).drop(
        "pounds"
    )


def join_entities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove exact duplicates from the health and tobacco entities, then join them on the respondent key."""
    health, tobacco = (
        read_table(spark, inputs, name) for name in ("health_status", "tobacco_use")
    )
    joined = join_respondents(health, tobacco, without_repeats=True)
    return joined.select("_state", "seqno", *HEALTH.answers, *TOBACCO.answers)


def semi_join_cohort(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the tobacco rows of married respondents."""
    tobacco, demographic = (
        read_table(spark, inputs, name) for name in ("tobacco_use", "demographic")
    )
    return filter_by_cohort(tobacco, demographic, col("marital") == 1)
