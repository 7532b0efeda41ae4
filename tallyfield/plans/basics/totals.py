"""Single-entity aggregations: counts, means and standard deviations."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.operators.shaping import filter_by_states, union_all, without_codes
from tallyfield.operators.summaries import summarise
from tallyfield.plans.reports.comparisons import (
    DEMOGRAPHICS,
    HEALTH_STATUS,
    TOBACCO_USE,
)
from tallyfield.plans.reports.views import EXCLUDED_CODES
from tallyfield.schema import MODELLED_STATES
from tallyfield.sources.tables import Inputs, read_table


def count_non_null(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the non-null answers to each tobacco question."""
    return summarise(
        read_table(spark, inputs, "tobacco_use"), "filled", TOBACCO_USE.means
    )


def count_distinct(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute exact distinct counts of interview and sampling unit IDs in staging."""
    id_columns = {"interview_numbers": "seqno", "sample_units": "_psu"}
    return summarise(read_table(spark, inputs, "interviews"), "distinct", id_columns)


def global_averages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the nationwide means of the education, income and employment codes."""
    return summarise(
        read_table(spark, inputs, "demographic"), "mean", DEMOGRAPHICS.means
    )


def grouped_average(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean income code for each education code."""
    return summarise(
        read_table(spark, inputs, "demographic"),
        "mean",
        {"average_income2": "income2"},
        ["educa"],
    )


def grouped_stddev(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the sample standard deviation of the income code for each education code."""
    return summarise(
        read_table(spark, inputs, "demographic"),
        "deviation",
        {"income2_spread": "income2"},
        ["educa"],
    )


def having_filter(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return ``grouped_average`` without the null and refused groups. Spark pushes the predicate down to the scan."""
    return without_codes(
        grouped_average(spark, inputs), {"educa": EXCLUDED_CODES["educa"]}
    )


def union_states(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Union the single-row health summaries of the modelled states."""
    health = read_table(spark, inputs, "health_status")
    mean_columns = {"state": "_state", **HEALTH_STATUS.means}
    return union_all(
        summarise(filter_by_states(health, [state]), "mean", mean_columns)
        for state in MODELLED_STATES
    )
