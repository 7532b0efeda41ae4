"""SCD Type 2 history of each respondent's answers, with validity intervals for reproducing earlier reports.

A message with unchanged answers creates no version, but may do so if a late message is inserted before it. All
messages are therefore kept in ``<table>_messages``, and a merge rebuilds the versions of the affected respondents.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lead,
    struct,
    when,
)

from tallyfield.operators.colocation import estimate_respondent_partitions
from tallyfield.operators.joins import Cohort
from tallyfield.operators.lookups import salted_lookup_join
from tallyfield.operators.numbering import add_row_index
from tallyfield.operators.shaping import round_to_integers
from tallyfield.plans.modelling.corrections import MESSAGE_ORDER
from tallyfield.schema import ENTITY_ANSWERS, KEY
from tallyfield.shared import checkpoint
from tallyfield.sources.catalog import Layer

HISTORY_TABLE = "interview_history"


def _with_position_and_neighbour(
    messages_df: DataFrame, value: Column, offset: int, has_hot_key: bool
) -> DataFrame:
    """Add each message's 1-based row number per respondent (``place``) and ``lead(value, offset)`` (``neighbour``).

    A window would send all messages for a hot key to one task, so skewed input uses a range-partitioned row index.
    """
    if not has_hot_key:
        window = Window.partitionBy(*KEY).orderBy(*MESSAGE_ORDER)
        row_number = F.row_number().over(window).cast("long")
        return messages_df.withColumns(
            {"place": row_number, "neighbour": lead(value, offset).over(window)}
        )
    indexed_df, row_count = add_row_index(
        messages_df, [*map(col, (*KEY, *MESSAGE_ORDER))], "number"
    )
    shifted_df = indexed_df.select(
        (col("number") - offset).alias("number"), *KEY, value.alias("neighbour")
    )
    key_stats_df = checkpoint(
        indexed_df.groupBy(*KEY).agg(
            F.min("number").alias("first"), count("*").alias("rows")
        )
    )
    joined_df = salted_lookup_join(
        indexed_df.join(shifted_df, ["number", *KEY], "left"),
        key_stats_df,
        KEY,
        "rows",
        row_count,
        col("number"),
    )
    return joined_df.select(
        *messages_df.columns,
        (col("number") - col("first") + 1).alias("place"),
        "neighbour",
    )


def build_versions(messages_df: DataFrame) -> DataFrame:
    """Build a version for each distinct message that changes a respondent's answers. Null timestamps sort first."""
    has_hot_key = estimate_respondent_partitions([messages_df]) is None
    changed_cols = (
        when(~col(name).eqNullSafe(col("neighbour")[name]), name)
        for name in sorted(ENTITY_ANSWERS)
    )
    changes_df = (
        _with_position_and_neighbour(
            messages_df, struct(*ENTITY_ANSWERS), -1, has_hot_key
        )
        .filter(~struct(*ENTITY_ANSWERS).eqNullSafe(col("neighbour")))
        .withColumn(
            "changed_questions",
            when(isnotnull("neighbour"), concat_ws(",", *changed_cols)),
        )
        .drop("place", "neighbour")
    )
    return _with_position_and_neighbour(
        changes_df, struct("recorded_at"), 1, has_hot_key
    ).select(
        *("_state", "seqno", col("place").alias("version_no"), "message_id"),
        col("recorded_at").alias("valid_from"),
        col("neighbour.recorded_at").alias("valid_to"),
        isnull("neighbour").alias("is_current"),
        *("changed_questions", *ENTITY_ANSWERS),
    )


def merge_into_history(
    layer: Layer, feed_df: DataFrame, table: str = HISTORY_TABLE
) -> DataFrame:
    """Merge messages into the history table, creating it if needed, and read it back.

    Merges are idempotent and batches may be applied in any order. If a merge is interrupted, retry the same batch.
    """
    batch_df = round_to_integers(feed_df.select(*KEY, *MESSAGE_ORDER, *ENTITY_ANSWERS))
    log_table = f"{table}_messages"
    if not layer.has(table):
        return layer.create(
            table, build_versions(layer.replace(log_table, batch_df.distinct()))
        )
    affected_keys = Cohort(batch_df)
    existing_df, unaffected_df = affected_keys.split(layer.read(log_table))
    messages_df = checkpoint(existing_df.unionByName(batch_df).distinct())
    layer.swap(log_table, unaffected_df.unionByName(messages_df))
    return layer.swap(
        table,
        affected_keys.split(layer.read(table)).others.unionByName(
            build_versions(messages_df)
        ),
    )


def as_of(history_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each respondent that was valid at ``timestamp``."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    return history_df.filter(
        has_started & (col("is_current") | (col("valid_to") > timestamp))
    )
