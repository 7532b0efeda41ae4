"""Row-level joins of entities on the respondent key."""

from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyfield.operators.colocation import estimate_respondent_partitions
from tallyfield.operators.copies import count_rows_per_key
from tallyfield.operators.lookups import get_shuffle_partitions
from tallyfield.operators.pairs import explode_counts_sql
from tallyfield.operators.shaping import union_all
from tallyfield.operators.sizing import broadcast_if_small, can_broadcast
from tallyfield.schema import KEY
from tallyfield.shared import checkpoint

# Above these row or join pair counts, a respondent is a hot key and is spread across multiple tasks.
HOT_KEY_ROW_THRESHOLD = 10_000
HOT_KEY_PAIR_THRESHOLD = 100_000


class Split(NamedTuple):
    """A DataFrame's rows, split into cohort members and non-members."""

    members: DataFrame
    others: DataFrame


def _split_by_keys(df: DataFrame, keys_df: DataFrame) -> Split:
    return Split(
        *(
            df.join(keys_df, list(KEY), how).select(*df.columns)
            for how in ("left_semi", "left_anti")
        )
    )


class Cohort:
    """The distinct respondent keys of a DataFrame, computed once and reused across splits."""

    def __init__(self, rows: DataFrame):
        self._keys = checkpoint(rows.select(*KEY).distinct())
        self._is_small = can_broadcast(self._keys, self._keys.count())

    def split(self, df: DataFrame, hot_rows: int = HOT_KEY_ROW_THRESHOLD) -> Split:
        """Split a DataFrame by cohort membership without duplicating rows.

        A cohort that is too large to broadcast uses a shuffle join. Adaptive execution measures partitions in
        compressed bytes and can miss skew from many similar rows, so hot keys are matched without a shuffle.
        """
        if self._is_small:
            return _split_by_keys(df, broadcast(self._keys))
        if estimate_respondent_partitions([df]):
            return _split_by_keys(df, self._keys)
        hot_keys_df = broadcast_if_small(
            df.groupBy(*KEY).count().filter(col("count") > hot_rows)
        )
        hot_df, non_hot_df = _split_by_keys(df, hot_keys_df)
        hot_member_keys_df = broadcast_if_small(
            _split_by_keys(self._keys, hot_keys_df).members
        )
        return Split(
            *(
                hot_part.union(non_hot_part)
                for hot_part, non_hot_part in zip(
                    _split_by_keys(hot_df, hot_member_keys_df),
                    _split_by_keys(non_hot_df, self._keys),
                )
            )
        )


def filter_by_cohort(
    df: DataFrame, members_df: DataFrame, condition: Column
) -> DataFrame:
    """Return rows whose respondent has at least one row in ``members_df`` that meets the condition."""
    return Cohort(members_df.filter(condition)).split(df).members


def join_respondents(
    left_df: DataFrame,
    right_df: DataFrame,
    how: str = "inner",
    without_repeats: bool = False,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
    hot_pairs: int = HOT_KEY_PAIR_THRESHOLD,
) -> DataFrame:
    """Inner or left join on the respondent key. Duplicates fan out unless ``without_repeats`` deduplicates the inputs.

    Adaptive execution detects join skew by compressed input size, so it misses keys with many similar rows or with
    few rows but a large fan-out. Hot keys, those with more than ``hot_rows`` rows on either side or more than
    ``hot_pairs`` join pairs, are identified first. Matched hot keys use a salted join; unmatched ones skip the shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}.")
    join_keys = list(KEY)
    pair_count = col("left_rows").cast("double") * col("right_rows")
    key_counts_df = count_rows_per_key({"left_rows": left_df, "right_rows": right_df})
    hot_keys_df = broadcast_if_small(
        key_counts_df.filter(
            (pair_count > hot_pairs) | (greatest("left_rows", "right_rows") > hot_rows)
        )
    )
    if without_repeats:
        left_df = left_df.distinct()
        right_df = right_df.distinct()
    if hot_keys_df.isEmpty():
        return left_df.join(right_df, join_keys, how)
    non_hot_df = left_df.join(hot_keys_df, join_keys, "left_anti").join(
        right_df.join(hot_keys_df, join_keys, "left_anti"), join_keys, how
    )
    unmatched_dfs = (
        [left_df.join(hot_keys_df.filter(pair_count == 0), join_keys, "left_semi")]
        if how == "left"
        else []
    )
    return union_all(
        [
            non_hot_df,
            _salted_grid_join(
                left_df,
                right_df,
                hot_keys_df.filter(pair_count > 0),
                isqrt(hot_pairs) + 1,
            ),
            *unmatched_dfs,
        ]
    )


def _salted_grid_join(
    left_df: DataFrame,
    right_df: DataFrame,
    hot_keys_df: DataFrame,
    rows_per_bucket: int,
) -> DataFrame:
    """Join deduplicated hot-key rows on a grid of left and right salt buckets, then restore the duplicate pairs."""
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    salted_keys = [*KEY, "left_slice", "right_slice"]

    def get_bucket_count(side: str) -> Column:
        return least(ceil(col(f"{side}_rows") / rows_per_bucket), lit(num_partitions))

    def deduplicate_and_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        hot_df = rows.join(hot_keys_df, list(KEY))
        row_counts_df = hot_df.groupBy(*hot_df.columns).agg(
            count("*").alias(f"{side}_copies")
        )
        salted_df = row_counts_df.withColumn(
            f"{side}_slice", pmod(xxhash64(*rows.columns), get_bucket_count(side))
        )
        replicated_df = salted_df.withColumn(
            f"{other_side}_slice",
            explode(sequence(lit(0), get_bucket_count(other_side) - 1)),
        )
        return replicated_df.drop("left_rows", "right_rows").repartition(
            num_partitions, *salted_keys
        )

    pairs_df = deduplicate_and_salt(left_df, "left", "right").join(
        deduplicate_and_salt(right_df, "right", "left"), salted_keys
    )
    output_columns = list(dict.fromkeys(left_df.columns + right_df.columns))
    pair_counts_df = pairs_df.select(
        *output_columns, (col("left_copies") * col("right_copies")).alias("pair_count")
    )
    return left_df.sparkSession.sql(
        explode_counts_sql("{counted}", output_columns, tasks=num_partitions),
        counted=pair_counts_df,
    )
