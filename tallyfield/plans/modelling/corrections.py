"""Upsert late-arriving and corrected interviews into an entity table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tallyfield.operators.joins import Cohort
from tallyfield.operators.shaping import round_to_integers, union_all
from tallyfield.plans.modelling.entities import unite_years
from tallyfield.schema import KEY, Entity
from tallyfield.sources.catalog import Layer

# Sort columns that order a respondent's messages from oldest to latest; null timestamps sort first.
MESSAGE_ORDER = ("recorded_at", "message_id")


def write_merge_target(
    layer: Layer, table: str, interviews: DataFrame, entity: Entity
) -> DataFrame:
    """Write an entity's distinct rows for all years, with the metadata columns that merges update."""
    entity_df = (
        unite_years(interviews)
        .select("seqno", "_state", "survey_year", *entity.answers)
        .distinct()
    )
    null_metadata = {
        "message_id": lit(None).cast("long"),
        "recorded_at": lit(None).cast("timestamp"),
    }
    return layer.replace(
        table, entity_df.withColumns({**null_metadata, "origin": lit("kept")})
    )


def merge_messages(target_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert the feed into the target, replacing all of a respondent's rows with their latest message.

    Previously merged rows are compared with the feed, so merges are idempotent and order-independent. ``origin``
    is 'updated' if the respondent was in the original target and 'inserted' otherwise.
    """
    value_cols = [
        column
        for column in target_df.columns
        if column not in (*KEY, *MESSAGE_ORDER, "origin")
    ]
    messages_df = round_to_integers(feed_df.select(*KEY, *MESSAGE_ORDER, *value_cols))
    # An explicit null filter gives both joins the same input plan, so they reuse one shuffle of the target.
    has_key = col("_state").isNotNull() & col("seqno").isNotNull()
    matched_df, unmatched_df = Cohort(messages_df).split(target_df.filter(has_key))
    candidates_df = union_all(
        [matched_df, messages_df.withColumn("origin", lit("inserted"))]
    )
    latest_df = candidates_df.groupBy(*KEY).agg(
        F.max(struct(*MESSAGE_ORDER, *value_cols)).alias("newest"),
        when(bool_or(col("origin") != "inserted"), "updated")
        .otherwise("inserted")
        .alias("origin"),
    )
    merged_df = union_all(
        [
            target_df.filter(~has_key),
            unmatched_df,
            latest_df.select(*KEY, "newest.*", "origin"),
        ]
    )
    return merged_df.select(*target_df.columns)


def merge_feed(layer: Layer, table: str, feed_df: DataFrame) -> DataFrame:
    """Merge a feed into the target table and read it back. An interrupted merge leaves the table unchanged."""
    return layer.swap(table, merge_messages(layer.read(table), feed_df))
