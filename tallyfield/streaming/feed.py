"""Streaming jobs that maintain tables from the feed of individual interviews."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyfield.operators.codebook import Codebook
from tallyfield.operators.copies import latest_records_sql
from tallyfield.operators.shaping import round_to_integers
from tallyfield.plans.cleansing.rules import cleanse
from tallyfield.plans.modelling.corrections import MESSAGE_ORDER
from tallyfield.schema import ANSWER_ENTITIES, ENTITY_ANSWERS, KEY, Entity
from tallyfield.session import run_concurrently
from tallyfield.shared import cached
from tallyfield.sources.catalog import Layer
from tallyfield.streaming.running import (
    deduplicate_stream,
    start,
    resolve_stream_partitions,
)
from tallyfield.streaming.tables import (
    COMPACTION_INTERVAL,
    AppendOnlyTable,
    UpsertTable,
)

LATEST_INTERVIEWS_TABLE = "latest_interviews"
ALERTS_TABLE = "codebook_alerts"

_MESSAGE_KEY = ["message_id", "seqno", "_state"]


def feed_table_name(entity: Entity) -> str:
    """Return the name of the table that stores an entity's columns from each message."""
    return f"{entity.name}_feed"


def start_cleansing_stream(
    feed_df: DataFrame,
    layer: Layer,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that deduplicates and cleanses messages and appends them to the four ``<entity>_feed`` tables."""
    messages_df = round_to_integers(feed_df.select(*_MESSAGE_KEY, *ENTITY_ANSWERS))

    def cleanse_entity(df: DataFrame, entity: Entity) -> DataFrame:
        return cleanse(df.select(*_MESSAGE_KEY, *entity.answers), entity)

    tables = {
        entity: AppendOnlyTable(
            layer, feed_table_name(entity), cleanse_entity(messages_df, entity).schema
        )
        for entity in ANSWER_ENTITIES
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df:
            # Materialize the cache so that the four writes do not each update the stream's state.
            df.count()
            run_concurrently(
                df.sparkSession,
                lambda entity: tables[entity].write(
                    cleanse_entity(df, entity), batch_id
                ),
                tables,
            )

    return start(
        deduplicate_stream(messages_df),
        write_batch,
        layer,
        "cleansed_feed",
        trigger_interval,
        partitions,
    )


def read_cleansed_messages(layer: Layer) -> DataFrame:
    """Join the four ``<entity>_feed`` tables into one row per message."""
    entity_dfs = [
        layer.read(feed_table_name(entity)).drop("batch_id")
        for entity in ANSWER_ENTITIES
    ]
    return reduce(lambda left, right: left.join(right, _MESSAGE_KEY), entity_dfs)


def start_upsert_stream(
    feed_df: DataFrame,
    layer: Layer,
    trigger_interval: str | None = None,
    partitions: int | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Upsert each respondent's latest message into ``latest_interviews``. Late data never replaces a newer message."""
    messages_df = round_to_integers(
        feed_df.select(
            "seqno",
            "_state",
            "message_id",
            "recorded_at",
            "survey_year",
            *ENTITY_ANSWERS,
        )
    )
    merge_sql = latest_records_sql("{rows}", messages_df.columns, KEY, MESSAGE_ORDER)
    num_buckets = resolve_stream_partitions(messages_df, partitions)
    table = UpsertTable(
        layer,
        LATEST_INTERVIEWS_TABLE,
        messages_df.schema,
        merge_sql,
        num_buckets,
        fold_every,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(table.merged(batch_df), batch_id)

    return start(
        messages_df,
        write_batch,
        layer,
        LATEST_INTERVIEWS_TABLE,
        trigger_interval,
        partitions,
    )


def start_alert_stream(
    feed_df: DataFrame,
    codebook: Codebook,
    layer: Layer,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends a row to ``codebook_alerts`` for each answer that fails codebook validation.

    Deduplication runs after validation, so the stream keeps state for the few alerts rather than for every message.
    """
    invalid_df = codebook.unlisted_in_stream(feed_df, _MESSAGE_KEY).select(
        "message_id", "question", "_state", "seqno", "code"
    )
    alerts_df = round_to_integers(invalid_df, KEY)
    table = AppendOnlyTable(layer, ALERTS_TABLE, alerts_df.schema)
    return start(
        deduplicate_stream(alerts_df, ["message_id", "question"]),
        table.write,
        layer,
        ALERTS_TABLE,
        trigger_interval,
        partitions,
    )
