"""Health indicators by state and year. Windows and self-joins run only on pre-aggregated, state-level rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tallyfield.functions.answers import has_poor_health, is_smoker, valid
from tallyfield.functions.moments import Z_95, share
from tallyfield.operators.shaping import aggregate_rows
from tallyfield.shared import checkpoint

COMPARED_MEASURES = ("genhlth", "educa", "income2", "physhlth", "menthlth")
PREVENTION_QUESTIONS = ("hivtst6", "flushot6", "seatbelt")


def health_trend(interviews: DataFrame) -> DataFrame:
    """Compute mean general health and unhealthy days per state and year, with the prior year's mean general health."""
    previous_year_window = (
        Window.partitionBy("_state").orderBy("survey_year").rangeBetween(-1, -1)
    )
    return (
        interviews.groupBy("_state", "survey_year")
        .agg(
            count("*").alias("row_count"),
            avg(valid("genhlth")).alias("mean_genhlth"),
            avg(valid("physhlth")).alias("mean_physical_days"),
            avg(valid("menthlth")).alias("mean_mental_days"),
        )
        .withColumn(
            "previous_mean_genhlth", F.max("mean_genhlth").over(previous_year_window)
        )
    )


def smoking_prevalence(interviews: DataFrame) -> DataFrame:
    """Compute current smoking prevalence per state and year, with its standard error and descending rank."""
    prevalence = col("prevalence")
    sample_size = col("known_rows")
    rank = F.rank().over(Window.partitionBy("survey_year").orderBy(prevalence.desc()))
    return (
        interviews.filter(is_smoker().isNotNull())
        .groupBy("survey_year", "_state")
        .agg(count("*").alias("known_rows"), count_if(is_smoker()).alias("smokers"))
        .withColumn("prevalence", col("smokers") / sample_size)
        .withColumns(
            {
                "standard_error": sqrt(prevalence * (1 - prevalence) / sample_size),
                "state_rank": rank.cast("long"),
            }
        )
    )


def state_differences(
    interviews: DataFrame, measures: Sequence[str] = COMPARED_MEASURES
) -> DataFrame:
    """Run a two-sample z-test of means at 95% confidence for each measure and pair of states."""

    def build_moment_exprs(column: Column) -> dict[str, Column]:
        return {
            "rows": count(column),
            "mean": avg(column),
            "noise": try_divide(var_samp(column), count(column)),
        }

    state_stats = aggregate_rows(
        interviews,
        ["_state"],
        {name: build_moment_exprs(valid(name)) for name in measures},
        "measure",
    )
    eligible_stats = checkpoint(state_stats.filter(col("rows") >= 2))
    stats_a, stats_b = (
        eligible_stats.toDF(
            f"state_{side}", "measure", f"rows_{side}", f"mean_{side}", f"noise_{side}"
        )
        for side in "ab"
    )
    standard_error = sqrt(col("noise_a") + col("noise_b"))
    return (
        stats_a.join(stats_b, "measure")
        .filter(col("state_a") < col("state_b"))
        .select(
            *("measure", "state_a", "state_b", "rows_a", "rows_b", "mean_a", "mean_b"),
            standard_error.alias("standard_error"),
            when(
                standard_error > 0,
                F.abs(col("mean_a") - col("mean_b")) > Z_95 * standard_error,
            ).alias("differs"),
        )
    )


def state_versus_rest(
    interviews: DataFrame, questions: Sequence[str] = PREVENTION_QUESTIONS
) -> DataFrame:
    """Compare each state's share of answer code 1 with the pooled share of all other states, by question and year."""
    count_exprs = {
        question: {
            "answered": count(valid(question)),
            "yes": count_if(col(question) == 1),
        }
        for question in questions
    }
    national_window = Window.partitionBy("question", "survey_year")
    rest_answered, rest_yes = (
        F.sum(name).over(national_window) - col(name) for name in ("answered", "yes")
    )
    return (
        aggregate_rows(interviews, ["survey_year", "_state"], count_exprs, "question")
        .filter(col("answered") > 0)
        .select(
            *("question", "survey_year", "_state", "answered"),
            (col("yes") / col("answered")).alias("state_share"),
            rest_answered.alias("rest_answered"),
            try_divide(rest_yes, rest_answered).alias("rest_share"),
        )
    )


def compare_by_attempts(interviews: DataFrame, attempt_threshold: int = 5) -> DataFrame:
    """Summarise age, health and smoking by year, state and whether contact attempts reached ``attempt_threshold``."""
    return (
        interviews.filter(col("nattmpts").isNotNull())
        .groupBy(
            "survey_year",
            "_state",
            (col("nattmpts") >= attempt_threshold).alias("many_attempts"),
        )
        .agg(
            count("*").alias("row_count"),
            avg(valid("age")).alias("mean_age"),
            share(has_poor_health()).alias("poor_health_share"),
            share(valid("smoke100") == 1).alias("ever_smoked_share"),
        )
    )
