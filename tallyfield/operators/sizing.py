"""Broadcast hints guarded by a row count limit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyfield.shared import checkpoint

ROW_LIMIT_SETTING = "spark.tallyfield.broadcastRowLimit"
DEFAULT_ROW_LIMIT = 500_000


def can_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast row limit. Assumes narrow rows."""
    return row_count <= int(
        df.sparkSession.conf.get(ROW_LIMIT_SETTING, str(DEFAULT_ROW_LIMIT))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the aggregated side of a join, count it, and broadcast it only if it is small.

    AQE makes the same decision, but only after shuffling the large side. A DataFrame over the limit uses a shuffle
    join; checkpointing removes the aggregate from its plan, which lets Spark split that join's skewed partitions.
    """
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if can_broadcast(checkpointed_df, checkpointed_df.count())
        else checkpointed_df
    )
