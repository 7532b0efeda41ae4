"""Helpers for starting streaming queries and deduplicating redelivered rows."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyfield.sources.catalog import Layer

# State must track every message, so store it on disk in RocksDB unless the session overrides these settings.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def resolve_stream_partitions(df: DataFrame, partitions: int | None) -> int:
    """Return ``partitions`` if given, otherwise a default partition count for the stream.

    Default to the session's shuffle partitions if explicitly set or dynamic allocation is on, otherwise one per core.
    """
    spark = df.sparkSession
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    if not partitions and (
        dynamic_allocation or spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    ):
        return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return partitions or spark.sparkContext.defaultParallelism


def _with_isolated_session(df: DataFrame, partitions: int) -> DataFrame:
    """Rebind the stream to a copy of its session so that its settings do not affect other queries."""
    spark = df.sparkSession
    stream_session = df.sparkSession.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    for key, value in {
        **_ROCKSDB_STATE_SETTINGS,
        **spark.conf.getAll,
        _SHUFFLE_PARTITIONS_KEY: partitions,
    }.items():
        if stream_session.conf.isModifiable(key) or key.startswith("spark.tallyfield."):
            stream_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def start(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    layer: Layer,
    name: str,
    trigger_interval: str | None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    The query runs every ``trigger_interval`` (e.g. '5 minutes') or, if unset, until all available data is processed.
    Checkpoints are stored in the layer's directory next to the output tables, and a restart resumes from them. The
    first run permanently fixes the number of state ``partitions``, so choose it for the state's eventual size.
    """
    return (
        _with_isolated_session(df, resolve_stream_partitions(df, partitions))
        .writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .queryName(layer.qualified(name))
        .option("checkpointLocation", f"{layer.folder}/_progress/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Deduplicate a stream, emitting one row per key in the first micro-batch containing it. State stores only keys.

    Each task deduplicates locally first, so a heavily duplicated message does not skew the shuffle.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_cols).to_pandas().duplicated().to_numpy()
            )

    return df.mapInArrow(drop_local_duplicates, df.schema).dropDuplicates(
        list(key_cols)
    )
