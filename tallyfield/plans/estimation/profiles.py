"""Low-cost profiling of large tables. Shuffle size does not grow with the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
    xxhash64,
)

from tallyfield.functions import recodes
from tallyfield.operators.shaping import round_to_integers, melt
from tallyfield.operators.summaries import percentiles
from tallyfield.schema import KEY

REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
PROFILE_QUESTIONS = ("sex", "marital", "educa", "employ", "income2")

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_key_counts(interviews: DataFrame) -> DataFrame:
    """Count rows and estimate distinct identifiers per year and state, per year, per state and overall.

    HyperLogLog sketches are built once for each year and state, and merged for the subtotals.
    """
    identifiers = {
        "seqno_estimate": "seqno",
        "psu_estimate": "_psu",
        "respondent_estimate": xxhash64(*KEY),
    }
    sketches = [
        hll_sketch_agg(identifier, _SKETCH_BITS).alias(name)
        for name, identifier in identifiers.items()
    ]

    def estimate_cardinality(name: str) -> Column:
        sketch = hll_union_agg(name)
        # An unmerged sketch's estimate depends on input order, so union it with itself for a deterministic result.
        return hll_sketch_estimate(hll_union(sketch, sketch)).alias(name)

    return (
        round_to_integers(interviews, [*KEY, "_psu"])
        .groupBy("survey_year", "_state")
        .agg(count("*").alias("row_count"), *sketches)
        .cube("survey_year", "_state")
        .agg(
            F.sum("row_count").alias("row_count"),
            *map(estimate_cardinality, identifiers)
        )
    )


def reported_weight_pounds() -> Column:
    """Return the reported weight in pounds, including implausible values, or null if none was reported."""
    weight = col("weight2")
    return when(weight.between(1, recodes.METRIC_CODES[1]), recodes.pounds(weight))


def body_percentiles(
    demographic: DataFrame, percents: Sequence[int] = REPORTED_PERCENTILES
) -> DataFrame:
    """Compute per-state percentiles of weights in pounds and of imperial heights in inches."""
    height = col("height3")
    inches = when(
        recodes.is_imperial_height(height), recodes.imperial_to_inches(height)
    )
    long_df = melt(
        demographic,
        ["_state"],
        {"pounds": reported_weight_pounds(), "inches": inches},
        "measure",
        "estimate",
    )
    return percentiles(long_df, ["_state", "measure"], "estimate", percents)


def frequent_profiles(
    demographic: DataFrame,
    questions: Sequence[str] = PROFILE_QUESTIONS,
    one_in_n: int = 200,
) -> DataFrame:
    """Return the answer combinations with a relative frequency of at least ``1 / one_in_n``, treating nulls as 0.

    Combinations of coded answers have low cardinality, so an exact count is cheaper than a sketch.
    """
    total_rows = demographic.agg(count("*")).scalar()
    counts = (
        demographic.fillna(0, list(questions))
        .groupBy(*questions)
        .agg(count("*").alias("estimated_rows"))
    )
    return counts.filter(col("estimated_rows") * one_in_n >= total_rows)
