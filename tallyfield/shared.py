"""Intermediate storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyfield.sources.files import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it is then given a temporary folder until the process ends.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyfield-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        spark.conf.set(CHECKPOINT_DIR_KEY, checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return frame.checkpoint()


def _materialize_as_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the checkpoint directory. The files are deleted at process exit.

    Unlike a checkpoint, the result supports pruning on read.
    """
    path = new_checkpoint_path(frame.sparkSession, label)
    atexit.register(HadoopFolder(frame.sparkSession, path).remove)
    return _materialize_as_parquet(frame, path)


@contextmanager
def scratch_table(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame like ``stored``, but delete the files when the context exits."""
    path = new_checkpoint_path(frame.sparkSession, label)
    try:
        yield _materialize_as_parquet(frame, path)
    finally:
        HadoopFolder(frame.sparkSession, path).remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
