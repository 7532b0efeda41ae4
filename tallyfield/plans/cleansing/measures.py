"""Unit normalisation and median imputation for weights and heights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyfield.functions import recodes
from tallyfield.functions.answers import (
    PLAUSIBLE_HEIGHT_RANGE_INCHES,
    PLAUSIBLE_WEIGHT_RANGE_LBS,
)
from tallyfield.operators.shaping import melt
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.operators.summaries import percentiles

_PLAUSIBLE_RANGES = {
    "pounds": PLAUSIBLE_WEIGHT_RANGE_LBS,
    "inches": PLAUSIBLE_HEIGHT_RANGE_INCHES,
}


def convert_heights_to_inches(demographic: DataFrame) -> DataFrame:
    """Convert imperial and metric heights to inches, recording the original unit in ``given_as``."""
    height = col("height3")
    rules = [recodes.FILL_NULL, recodes.FEET_TO_INCHES, recodes.CENTIMETRES_TO_INCHES]
    unit = (
        when(height.isNull(), "blank")
        .when(recodes.is_imperial_height(height), "imperial")
        .when(recodes.is_metric(height), "metric")
        .otherwise("other")
    )
    return demographic.select(
        "seqno",
        "_state",
        "height3",
        recodes.recode(height, rules).alias("height_inches"),
        unit.alias("given_as"),
    )


def impute_implausible_measures(demographic: DataFrame) -> DataFrame:
    """Convert to pounds and inches, and impute implausible values with the median plausible value per state and sex."""
    measures_df = demographic.select(
        "seqno",
        "_state",
        "sex",
        recodes.pounds(col("weight2")).alias("pounds"),
        recodes.inches(col("height3")).alias("inches"),
    )
    in_range = {
        measure: col(measure).between(*bounds)
        for measure, bounds in _PLAUSIBLE_RANGES.items()
    }
    plausible_values = {
        measure: when(is_plausible, col(measure))
        for measure, is_plausible in in_range.items()
    }
    long_df = melt(measures_df, ["_state", "sex"], plausible_values, "measure", "value")
    medians = (
        percentiles(long_df, ["_state", "sex", "measure"], "value", [50])
        .groupBy(col("_state").alias("group_state"), col("sex").alias("group_sex"))
        .agg(
            *[
                F.max(when(col("measure") == name, col("value"))).alias(
                    f"median_{name}"
                )
                for name in in_range
            ]
        )
    )
    join_condition = (col("_state") == col("group_state")) & col("sex").eqNullSafe(
        col("group_sex")
    )
    imputed = {
        measure: is_plausible.eqNullSafe(False)
        for measure, is_plausible in in_range.items()
    }
    return measures_df.join(broadcast_if_small(medians), join_condition, "left").select(
        "seqno",
        "_state",
        "sex",
        *[
            when(flag, col(f"median_{name}")).otherwise(col(name)).alias(name)
            for name, flag in imputed.items()
        ],
        *[flag.alias(f"{name}_repaired") for name, flag in imputed.items()],
    )
