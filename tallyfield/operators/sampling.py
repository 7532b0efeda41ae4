"""Exact-size stratified sampling without sorting a stratum in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tallyfield.operators.sizing import broadcast_if_small

_BAND_BITS = 12


def _sampling_hash(stratum_col: str, unit_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), stratum_col, unit_col)


def sample_stratified_exact(
    df: DataFrame, stratum_col: str, unit_col: str, one_in_n: int, seed: int = 0
) -> DataFrame:
    """Sample 1 in ``one_in_n`` of each stratum's distinct units, rounded up, and add their ``sample_weight``.

    The units with the lowest hashes are selected, regardless of row order or rows per unit. A histogram of 4,096 hash
    buckets identifies the bucket in which the quota is reached, so units only need ranking within a bucket.
    """
    unit_hash = _sampling_hash(stratum_col, unit_col, seed)
    units_df = df.select(stratum_col, unit_col)
    bucket = shiftrightunsigned(unit_hash, 64 - _BAND_BITS).alias("band")
    stratum_window = Window.partitionBy(stratum_col)
    cutoffs_df = (
        units_df.distinct()
        .groupBy(stratum_col, bucket)
        .count()
        .withColumn("population", F.sum("count").over(stratum_window))
        .withColumn("quota", ceil(col("population") / one_in_n))
        .withColumn(
            "places",
            col("quota")
            - F.sum("count").over(stratum_window.orderBy("band"))
            + col("count"),
        )
        .filter(col("places").between(1, col("count")))
        .select(
            stratum_col, col("band").alias("last_band"), "places", "population", "quota"
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(stratum_col, "band").orderBy(unit_hash, unit_col)
    )
    return (
        units_df.select("*", bucket)
        .join(broadcast_if_small(cutoffs_df), stratum_col)
        .filter(col("band") <= col("last_band"))
        .distinct()
        .withColumn(
            "drawn",
            (col("band") < col("last_band")) | (rank_in_bucket <= col("places")),
        )
        .filter("drawn")
        .select(
            stratum_col,
            unit_col,
            (col("population") / col("quota")).alias("sample_weight"),
        )
    )


def filter_by_sample_threshold(
    dfs: Sequence[DataFrame],
    sample_df: DataFrame,
    stratum_col: str,
    unit_col: str,
    seed: int = 0,
) -> list[DataFrame]:
    """Filter each DataFrame to rows whose hash does not exceed the highest sampled hash in their stratum.

    ``sample_df`` must come from ``sample_stratified_exact`` with the same seed. All rows of the sampled units are kept,
    plus those of a few units outside the sampling frame. Other rows are dropped at the scan, so a join with
    ``sample_df`` shuffles little more than the sample.
    """
    unit_hash = _sampling_hash(stratum_col, unit_col, seed)
    thresholds = broadcast_if_small(
        sample_df.groupBy(col(stratum_col).alias("_stratum")).agg(
            F.max(unit_hash).alias("_highest")
        )
    )
    within_threshold = (col(stratum_col) == col("_stratum")) & (
        unit_hash <= col("_highest")
    )
    return [df.join(thresholds, within_threshold, "left_semi") for df in dfs]
