"""Sink tables for micro-batches. Each batch writes to its own partition, so replays are idempotent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import LongType, StructField, StructType

from tallyfield.operators.shaping import union_all
from tallyfield.schema import KEY
from tallyfield.sources.catalog import Layer, get_bucket_count

COMPACTION_INTERVAL = 16


class AppendOnlyTable:
    """A table partitioned by ``batch_id`` to which each micro-batch appends its rows."""

    def __init__(
        self,
        layer: Layer,
        name: str,
        schema: StructType,
        num_buckets: int | None = None,
    ):
        self.layer = layer
        self.name = name
        self._written = set()
        layer.declare(
            name,
            StructType([*schema, StructField("batch_id", LongType())]),
            ["batch_id"],
            num_buckets,
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its partition, overwriting the output of any previous attempt."""
        self.layer.replace_partitions(
            self.name, df.withColumn("batch_id", lit(batch_id))
        )
        self._written.add(batch_id)

    def keep_only(self, batch_ids: Sequence[int]) -> None:
        """Delete partitions written by this run that are not in ``batch_ids``. Those from earlier runs are kept."""
        for batch_id in self._written.difference(batch_ids):
            self.layer.remove_partition(self.name, "batch_id", batch_id)
            self._written.remove(batch_id)

    def sql(self, batch_ids: Sequence[int]) -> str:
        """Return a SQL subquery that selects the rows of the given batches."""
        ids_sql = ", ".join(map(str, batch_ids)) or "NULL"
        return f"(SELECT * EXCEPT (batch_id) FROM {self.layer.qualified(self.name)} WHERE batch_id IN ({ids_sql}))"


def get_live_batch_ids(num_batches: int, fold_every: int) -> list[int]:
    """Return the batch IDs of an ``UpsertTable``'s live partitions after ``num_batches`` batches have completed.

    With ``fold_every=16``, every 16th batch compacts the previous 15 into its partition, every 256th the previous 255,
    and so on. This keeps the number of live partitions small and rewrites a row only once per power of 16.
    """
    live_ids, span = [], 1
    while num_batches:
        while num_batches % (span * fold_every) == 0:
            span *= fold_every
        live_ids.append(num_batches - 1)
        num_batches -= span
    return live_ids


class UpsertTable:
    """A merge-on-read table of respondent rows that supports batch upserts, exposed through the view ``name``.

    ``merge_sql`` reduces ``{rows}`` to the rows to retain, such as the latest per respondent. Each batch writes only
    its changes to ``<name>_batches`` instead of rewriting the table. That table is bucketed by respondent, so readers
    merge its partitions without a shuffle. The compaction interval, ``fold_every``, must never change.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        schema: StructType,
        merge_sql: str,
        num_buckets: int,
        fold_every: int,
    ):
        self._layer = layer
        self._name = name
        self._merge = merge_sql
        self._fold_every = fold_every
        self._batches = AppendOnlyTable(layer, f"{name}_batches", schema, num_buckets)
        self._buckets = (
            get_bucket_count(layer.spark, layer.qualified(self._batches.name))
            or num_buckets
        )
        if not layer.has(name):
            self._publish([])

    def merged(self, *dfs: DataFrame) -> DataFrame:
        """Apply the merge query to the union of ``dfs``."""
        return dfs[0].sparkSession.sql(self._merge, rows=union_all(dfs))

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's ``merged`` rows, compact if due, and delete partitions that no reader or replay needs."""
        previous_ids, live_ids = (
            get_live_batch_ids(num_batches, self._fold_every)
            for num_batches in (batch_id, batch_id + 1)
        )
        ids_to_compact = [
            previous_id for previous_id in previous_ids if previous_id not in live_ids
        ]
        df = (
            self.merged(changes_df, self._read(ids_to_compact))
            if ids_to_compact
            else changes_df
        )
        self._batches.write(df.repartition(self._buckets, *KEY), batch_id)
        self._publish(live_ids)
        self._batches.keep_only([*previous_ids, *live_ids])

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._layer.spark.sql(self._batches.sql(batch_ids))

    def _publish(self, live_ids: Sequence[int]) -> None:
        subquery = self._batches.sql(live_ids)
        self._layer.publish(
            self._name,
            self._merge.format(rows=subquery) if len(live_ids) > 1 else subquery,
        )


class RunningTotals:
    """A small aggregate table of BIGINT sums per group, exposed through the view ``name``.

    Each batch stores the previous batch's totals plus its own deltas. ``metrics`` maps view columns to SQL expressions.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        groups: StructType,
        sum_cols: Sequence[str],
        metrics: Mapping[str, str],
    ):
        self._layer = layer
        self._name = name
        self._groups = groups.names
        self._sums = sum_cols
        self._report = metrics
        schema = StructType(
            [*groups, *[StructField(column, LongType()) for column in sum_cols]]
        )
        self._batches = AppendOnlyTable(layer, f"{name}_batches", schema)
        if not layer.has(name):
            self._publish([])

    def update(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add a batch's deltas to the previous totals, write the result, and point the view at it."""
        dfs = [deltas_df, self._layer.spark.sql(self._batches.sql([batch_id - 1]))]
        sum_exprs = [
            coalesce(F.sum(column), lit(0)).cast("long").alias(column)
            for column in self._sums
        ]
        self._batches.write(
            union_all(dfs).groupBy(*self._groups).agg(*sum_exprs), batch_id
        )
        self._publish([batch_id])
        self._batches.keep_only([batch_id - 1, batch_id])

    def _publish(self, batch_ids: Sequence[int]) -> None:
        select_list = ", ".join(
            [
                *self._groups,
                *[f"{expr} AS {name}" for name, expr in self._report.items()],
            ]
        )
        self._layer.publish(
            self._name, f"SELECT {select_list} FROM {self._batches.sql(batch_ids)}"
        )
