"""Audit snapshots of a run's rows, stored as headerless CSV in the entity's column order.

Snapshots are a run's largest output and are retained. Repeating field names on every line would triple their size.
"""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Format of the UTC start time in a run's directory name.
RUN_TIME_FORMAT = "%Y_%m_%d_%H_%M_%S"


def new_run_folder(root: str) -> str:
    """Return a timestamped run directory path. A random suffix avoids collisions between runs in the same second."""
    return f"{root}/{datetime.now(timezone.utc).strftime(RUN_TIME_FORMAT)}_{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a CSV snapshot with nulls as empty fields. Fail if the snapshot already exists."""
    df.write.csv(path, mode="errorifexists")


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot with the given schema, failing on malformed rows."""
    return spark.read.csv(path, schema, mode="FAILFAST")
