"""Co-partition entity tables by respondent in a single shuffle when key skew allows it.

Deduplication, per-respondent counts and joins can all reuse this partitioning, and a table stored with it needs no
further shuffle. However, it sends all of a respondent's rows to one task, so key skew is estimated first.
Without co-partitioning, each step shuffles separately and reduces hot keys with map-side aggregation.
"""

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallyfield.operators.shaping import union_all
from tallyfield.schema import KEY

# A task joining three tables holds this many rows of each at the same time, in two hash tables and a sort.
ROWS_PER_PARTITION = 400_000
_MIN_ROWS_PER_CORE = 25_000
_FEWEST_PARTITIONS, _MOST_PARTITIONS = 2, 100_000
_NUM_HASH_BINS = 1_024


def estimate_key_partitions(dfs: Iterable[DataFrame], fan_out: int = 1) -> int | None:
    """Estimate a shared partition count for the DataFrames, or return None if one key would fill half a partition.

    Each DataFrame is keyed by all its columns. Rows are counted in hash bins, which reads only the key and shuffles
    very little data. The largest bin exceeds the mean by roughly the row count of the most frequent key. ``fan_out``
    is the number of rows a task produces per input row.
    """
    key_bin = pmod(F.hash("*"), lit(_NUM_HASH_BINS)).alias("bin")
    keys = union_all(
        df.select(lit(index).alias("frame"), key_bin) for index, df in enumerate(dfs)
    )
    bin_stats = (
        keys.groupBy("frame", "bin")
        .count()
        .groupBy("frame")
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    max_rows = max((total for _, total, _ in bin_stats), default=0)
    max_key_rows = max(
        (max_bin_rows - total / _NUM_HASH_BINS for _, total, max_bin_rows in bin_stats),
        default=0,
    )

    parallelism = min(
        keys.sparkSession.sparkContext.defaultParallelism,
        max_rows // _MIN_ROWS_PER_CORE,
    )

    def count_partitions(row_count: int) -> int:
        return min(
            max(_FEWEST_PARTITIONS, parallelism, ceil(row_count / ROWS_PER_PARTITION)),
            _MOST_PARTITIONS,
        )

    return (
        count_partitions(max_rows * fan_out)
        if max_key_rows <= max_rows / count_partitions(max_rows) / 2
        else None
    )


def estimate_respondent_partitions(
    dfs: Iterable[DataFrame], fan_out: int = 1
) -> int | None:
    """Estimate a shared partition count by respondent, or return None if one respondent would fill half a partition."""
    return estimate_key_partitions((df.select(*KEY) for df in dfs), fan_out)


def deduplicate_partitioned_by_respondent(
    df: DataFrame, partitions: int | None
) -> DataFrame:
    """Deduplicate rows, repartitioning by respondent if ``estimate_respondent_partitions`` returned a count."""
    return (df.repartition(partitions, *KEY) if partitions else df).distinct()


def deduplicate_for_join(*dfs: DataFrame) -> list[DataFrame]:
    """Deduplicate each DataFrame in preparation for a join on the respondent key."""
    partitions = estimate_respondent_partitions(dfs)
    return [deduplicate_partitioned_by_respondent(df, partitions) for df in dfs]
