"""State comparisons adjusted for differences in demographic composition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from tallyfield.functions.answers import has_poor_health, is_smoker
from tallyfield.functions.factors import build_factor
from tallyfield.functions.moments import share
from tallyfield.schema import KEY


def age_adjusted_smoking_rates(interviews: DataFrame) -> DataFrame:
    """Compute crude and age-adjusted smoking rates per state and year.

    Uses direct standardisation to the nationwide age distribution pooled over all years. Age bands with no
    respondents in a state and year are excluded from that group's standard population.
    """
    band_rates = (
        interviews.select(
            "survey_year",
            "_state",
            build_factor("age").level.alias("band"),
            is_smoker().alias("smokes"),
        )
        .dropna()
        .groupBy("survey_year", "_state", "band")
        .agg(count("*").alias("rows"), share(col("smokes")).alias("rate"))
        .withColumn(
            "standard", F.sum("rows").over(Window.partitionBy("band")).cast("double")
        )
    )
    row_count = col("rows")
    rate = col("rate")
    weight = col("standard")
    return band_rates.groupBy("survey_year", "_state").agg(
        F.sum(row_count).alias("known_rows"),
        (F.sum(row_count * rate) / F.sum(row_count)).alias("crude_rate"),
        (F.sum(weight * rate) / F.sum(weight)).alias("adjusted_rate"),
        (
            sqrt(F.sum(weight * weight * rate * (1 - rate) / row_count)) / F.sum(weight)
        ).alias("standard_error"),
    )


def weighted_poor_health(weights: DataFrame, health: DataFrame) -> DataFrame:
    """Compute each state's share of respondents in poor health, unweighted and weighted by ``raked_weight``.

    Each respondent counts once, using the mean of their weights and of their answers. ``effective_respondents`` is
    Kish's effective sample size, which reflects the precision lost to weighting.
    """
    weight = col("weight")
    poor_health = col("poor")
    respondent_weights = weights.groupBy(*KEY).agg(avg("raked_weight").alias("weight"))
    respondent_health = (
        health.groupBy(*KEY).agg(share(has_poor_health()).alias("poor")).dropna()
    )
    return (
        respondent_weights.join(respondent_health, list(KEY))
        .groupBy("_state")
        .agg(
            count("*").alias("respondents"),
            avg(poor_health).alias("poor_health_share"),
            (F.sum(weight * poor_health) / F.sum(weight)).alias("weighted_share"),
            (F.sum(weight) ** 2 / F.sum(weight * weight)).alias(
                "effective_respondents"
            ),
        )
    )
