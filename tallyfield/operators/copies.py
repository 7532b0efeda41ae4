"""Resolve, compare and count duplicate respondent records.

All operators use aggregates with fixed-size state, so a respondent with many duplicates is partially aggregated
within each task before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from tallyfield.operators.shaping import union_all
from tallyfield.schema import KEY


def _other_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in excluded]


def _count_true(flags: Sequence[Column]) -> Column:
    return reduce(add, (when(flag, 1).otherwise(0) for flag in flags), lit(0)).cast(
        "long"
    )


def select_most_complete_records(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Return the row with the fewest nulls for each key, with the key's row count in ``copies``.

    Ties are broken by choosing the smallest row.
    """
    answers = _other_columns(df, key)
    null_count = _count_true([col(answer).isNull() for answer in answers])
    deduped = df.groupBy(*key).agg(
        F.min(struct(null_count, *answers)).alias("best"), count("*").alias("copies")
    )
    return deduped.select(
        *[column if column in key else f"best.{column}" for column in df.columns],
        "copies",
    )


def latest_records_sql(
    source: str, columns: Sequence[str], key: Sequence[str], order: Sequence[str]
) -> str:
    """Build SQL that selects the latest row per key from ``source`` by ``order``, with nulls ranking lowest."""
    rest = [column for column in columns if column not in (*key, *order)]
    return f"""
        SELECT {", ".join(column if column in key else f"newest.{column}" for column in columns)}
        FROM (SELECT {", ".join(key)}, max(struct({", ".join([*order, *rest])})) AS newest FROM {source} GROUP BY ALL)
    """


def find_conflicting_duplicates(
    df: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Return ``copies``, ``versions`` and ``differing_questions`` for each respondent with conflicting rows.

    Given a count from ``estimate_respondent_partitions``, the rows are shuffled once, and the many respondents without
    duplicates are filtered out before any answers are compared.
    """

    def has_conflict(answer: str) -> Column:
        is_partly_null = count(answer).between(1, count("*") - 1)
        return is_partly_null | (F.min(answer) != F.max(answer))

    if partitions:
        has_duplicate = count("*").over(Window.partitionBy(*KEY)) > 1
        df = (
            df.repartition(partitions, *KEY)
            .withColumn("has_copy", has_duplicate)
            .filter("has_copy")
            .drop("has_copy")
        )
    conflicts = [
        when(has_conflict(answer), answer) for answer in sorted(_other_columns(df, KEY))
    ]
    versions = df.groupBy(*df.columns).count()
    return (
        versions.groupBy("_state", "seqno")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *conflicts).alias("differing_questions"),
        )
        .filter(col("versions") > 1)
    )


def merge_consistent_answers(
    dfs: Sequence[DataFrame], key: Sequence[str] = KEY
) -> DataFrame:
    """Merge the DataFrames into one row per key, keeping each answer whose non-null values all agree.

    ``entity_count`` is the number of DataFrames containing the key, and ``disputed_answers`` is the number of answers
    left null because duplicates conflict. Each DataFrame is shuffled once, with only its own columns. The union
    preserves that partitioning, so aggregating it replaces a chain of outer joins and needs no further shuffle.
    """

    def merge_duplicates(df: DataFrame) -> DataFrame:
        answers = _other_columns(df, key)
        return df.groupBy(*key).agg(
            *[
                when(F.min(answer) == F.max(answer), F.min(answer)).alias(answer)
                for answer in answers
            ],
            _count_true([F.min(answer) != F.max(answer) for answer in answers]).alias(
                "disputed_answers"
            ),
        )

    return (
        union_all(map(merge_duplicates, dfs))
        .groupBy(*key)
        .agg(
            *[
                F.max(answer).alias(answer)
                for df in dfs
                for answer in _other_columns(df, key)
            ],
            count("*").alias("entity_count"),
            F.sum("disputed_answers").alias("disputed_answers"),
        )
    )


def count_rows_per_key(
    dfs: Mapping[str, DataFrame], key: Sequence[str] = KEY
) -> DataFrame:
    """Return one row per key found in any DataFrame, with a row count column for each DataFrame."""
    keys = union_all(
        df.select(*key, lit(index).alias("_source"))
        for index, df in enumerate(dfs.values())
    )
    counts = [
        count_if(col("_source") == index).alias(name) for index, name in enumerate(dfs)
    ]
    return keys.groupBy(*key).agg(*counts)
