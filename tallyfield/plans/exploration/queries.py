"""Exploratory queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfield.operators.joins import join_respondents
from tallyfield.operators.pairs import count_pairs, first_n_pairs
from tallyfield.operators.ranking import limit_per_group, first_n_rows
from tallyfield.operators.shaping import round_to_integers, filter_by_states
from tallyfield.schema import HEALTH_CARE, DEMOGRAPHIC, HEALTH
from tallyfield.sources.tables import Inputs, read_table

PREVIEW_ROWS = 50
LISTED_ROWS = 20
LISTED_PAIRS = 12


def _year(spark: SparkSession, inputs: Inputs, year: int) -> DataFrame:
    return read_table(spark, inputs, "interviews").filter(col("survey_year") == year)


def _read_entity_for_state(
    spark: SparkSession, inputs: Inputs, name: str, state: int
) -> DataFrame:
    return filter_by_states(read_table(spark, inputs, name), [state])


def preview_staged_years(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return 50 arbitrary rows per staged year, with all columns, as a post-load sanity check."""
    return limit_per_group(
        read_table(spark, inputs, "interviews"), "survey_year", PREVIEW_ROWS
    )


def explore_state(
    spark: SparkSession, inputs: Inputs, state: int = 48, year: int = 2011
) -> DataFrame:
    """Return the earliest interviews for a state and year."""
    return first_n_rows(
        filter_by_states(_year(spark, inputs, year), [state]), LISTED_ROWS, ["imonth"]
    )


def explore_attempts(
    spark: SparkSession, inputs: Inputs, attempts: int = 5, year: int = 2012
) -> DataFrame:
    """Return a year's earliest interviews that took at least ``attempts`` contact attempts, nationwide."""
    return first_n_rows(
        _year(spark, inputs, year).filter(col("nattmpts") >= attempts),
        LISTED_ROWS,
        ["imonth"],
    )


def explore_hiv_test(
    spark: SparkSession, inputs: Inputs, state: int = 1, year: int = 2013
) -> DataFrame:
    """Return all respondents in a state and year who have had an HIV test."""
    tested = filter_by_states(_year(spark, inputs, year), [state]).filter(
        col("hivtst6") == 1
    )
    return tested.select("_state", "seqno", "hivtst6")


def explore_flu_shot(
    spark: SparkSession, inputs: Inputs, year: int = 2014
) -> DataFrame:
    """Return a year's first respondents by file month who had a flu shot, nationwide."""
    vaccinated = _year(spark, inputs, year).filter(col("flushot6") == 1)
    earliest = first_n_rows(
        vaccinated.select("fmonth", "_state", "seqno", "flushot6"),
        LISTED_ROWS,
        ["fmonth"],
    )
    return earliest.select("seqno", "flushot6")


def explore_seatbelt(
    spark: SparkSession, inputs: Inputs, year: int = 2015
) -> DataFrame:
    """Return a year's first interviews by file month for respondents who always wear a seat belt, nationwide."""
    return first_n_rows(
        _year(spark, inputs, year).filter(col("seatbelt") == 1), LISTED_ROWS, ["fmonth"]
    )


def join_years_on_health(
    spark: SparkSession, inputs: Inputs, years: tuple[int, int] = (2011, 2012)
) -> DataFrame:
    """Join respondents from two years on state and general health, returning the first 12 pairs per state."""
    earlier, later = (
        round_to_integers(
            _year(spark, inputs, year).select(
                "_state", "genhlth", col("seqno").alias(f"seqno_{year}")
            )
        )
        for year in years
    )
    return first_n_pairs(
        earlier, later, on=["_state", "genhlth"], per=["_state"], count=LISTED_PAIRS
    )


def right_join_on_state(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Right join demographic to tobacco rows on state, returning the first 12 pairs per state, even if unmatched."""
    demographic = read_table(spark, inputs, "demographic").select(
        "_state", col("seqno").alias("demographic_seqno")
    )
    tobacco = read_table(spark, inputs, "tobacco_use").select(
        "_state", col("seqno").alias("tobacco_seqno")
    )
    return first_n_pairs(
        demographic,
        tobacco,
        on=["_state"],
        per=["_state"],
        count=LISTED_PAIRS,
        how="right",
    )


def left_join_care_health(
    spark: SparkSession, inputs: Inputs, state: int = 48
) -> DataFrame:
    """Left join a state's health care rows to health status, flagging matches in ``has_health``."""
    care = _read_entity_for_state(spark, inputs, "health_care", state)
    health = _read_entity_for_state(spark, inputs, "health_status", state).withColumn(
        "has_health", lit(True)
    )
    joined = join_respondents(care, health, "left")
    return joined.select(
        *HEALTH_CARE.columns,
        *HEALTH.answers,
        col("has_health").isNotNull().alias("has_health"),
    )


def inner_join_on_state(
    spark: SparkSession, inputs: Inputs, state: int = 48
) -> DataFrame:
    """Count the fan-out per tobacco respondent in a state when joining to health with state as the only join key."""
    tobacco, health = (
        _read_entity_for_state(spark, inputs, name, state)
        for name in ("tobacco_use", "health_status")
    )
    return count_pairs(tobacco, health, on=["_state"], by=["seqno"])


def join_years_in_state(
    spark: SparkSession,
    inputs: Inputs,
    state: int = 48,
    years: tuple[int, int] = (2011, 2012),
) -> DataFrame:
    """For each first-year respondent in a state, count the second-year interviews with the same general health."""
    earlier, later = (
        filter_by_states(_year(spark, inputs, year), [state]) for year in years
    )
    return round_to_integers(count_pairs(earlier, later, on=["genhlth"], by=["seqno"]))


def join_years_on_children(
    spark: SparkSession,
    inputs: Inputs,
    state: int = 48,
    years: tuple[int, int] = (2011, 2012),
) -> DataFrame:
    """Count a state's cross-year respondent pairs with equal child counts, by the later respondent's employment."""
    earlier, later = (
        filter_by_states(_year(spark, inputs, year), [state])
        .select(*DEMOGRAPHIC.columns)
        .distinct()
        for year in years
    )
    return round_to_integers(
        count_pairs(later, earlier, on=["children"], by=["employ"])
    )
