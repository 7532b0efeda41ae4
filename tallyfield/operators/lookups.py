"""Salted lookup joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Salt buckets are sized so that at least this many fit in an average partition.
_SALTS_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used by any of the DataFrames (case-insensitive)."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    total_rows: int,
    salt_source: Column,
    how: str = "left",
    *,
    may_broadcast: bool = False,
) -> DataFrame:
    """Join ``df`` to a materialised ``lookup_df`` with one row per key, salting the hot keys.

    The lookup's ``count_col`` gives how many of the ``total_rows`` rows have each key. A key larger than a quarter of
    an average partition is salted by the hash of ``salt_source``, and its lookup row is replicated for each salt. At
    most four keys per shuffle partition can be that large, which bounds the hot key broadcast.

    The lookup grows with the data, so it uses a sort-merge join: Spark would go by its compressed size, which can be a
    tenth of the memory a broadcast needs. ``may_broadcast`` lets Spark choose, for when ``df`` is costly to shuffle.
    """
    rows_per_salt = max(
        1,
        -(
            -total_rows
            // (_SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        ),
    )
    num_salts_col = unique_column_name("slices", df, lookup_df)
    salt_col = unique_column_name("salt", df, lookup_df)
    num_salts = greatest(ceil(col(count_col) / rows_per_salt), lit(1))
    hot_keys = lookup_df.filter(col(count_col) > rows_per_salt).select(
        *join_keys, num_salts.alias(num_salts_col)
    )
    # Hashing the partition ID also spreads exact duplicates across salts. The ID is stable across task retries.
    salt = pmod(
        xxhash64(salt_source, spark_partition_id()), coalesce(num_salts_col, lit(1))
    )
    salted_df = (
        df.join(broadcast(hot_keys), list(join_keys), "left")
        .withColumn(salt_col, salt)
        .drop(num_salts_col)
    )
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df if may_broadcast else replicated_df.hint("merge"),
        [*join_keys, salt_col],
        how,
    ).drop(salt_col)
