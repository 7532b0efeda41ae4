"""Persisted table and view definitions for sessions without a metastore.

Spark's in-memory catalog is lost when the process exits. Saving each ``CREATE`` statement alongside the data lets
the next process restore the same tables. Writes alternate between two numbered files per definition, so a crash
mid-write leaves the previous version intact.
"""

import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyfield.sources.files import HadoopFolder

log = logging.getLogger(__name__)

_COMPLETE_DEFINITION_PATTERN = re.compile(r"(.*)\n-- version (\d+)\.\n", re.DOTALL)


class DefinitionStore:
    """File-backed store for the ``CREATE`` statements of one database."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self._spark = spark
        self._database = database
        self._files = HadoopFolder(spark, f"{folder}/_definitions")

    def save(self, name: str) -> None:
        """Save the current DDL of a table or view."""
        self._write(
            name,
            self._spark.sql(f"SHOW CREATE TABLE {self._database}.{name}").first()[0],
        )

    def forget(self, name: str) -> None:
        """Write a tombstone for a dropped table."""
        self._write(name, "")

    def restore(self) -> None:
        """Register the saved tables, then the views that depend on them."""
        definitions = {
            name: self._newest(name)[1]
            for name in sorted({file.split(".")[0] for file in self._files.names()})
        }
        for name, statement in definitions.items():
            if statement.startswith("CREATE TABLE"):
                self._spark.sql(statement)
                if "PARTITIONED BY" in statement:
                    self._spark.catalog.recoverPartitions(f"{self._database}.{name}")
        self._restore_views(
            {
                name: ddl
                for name, ddl in definitions.items()
                if ddl.startswith("CREATE VIEW")
            }
        )

    def _restore_views(self, pending_views: dict[str, str]) -> None:
        """Create the views. They may depend on each other, so retry failures until a pass makes no progress."""
        errors = {}
        for name, statement in pending_views.items():
            try:
                self._spark.sql(statement)
            except AnalysisException as error:
                errors[name] = error.getMessage()
        if len(errors) < len(pending_views):
            self._restore_views({name: pending_views[name] for name in errors})
            return
        for name, message in errors.items():
            log.warning(
                "View %s.%s has to be published again: %s",
                self._database,
                name,
                message,
            )

    def _newest(self, name: str) -> tuple[int, str]:
        """Return the version and DDL of the latest complete definition. An unversioned file counts as version 0."""
        unversioned, *versioned = (
            self._files.read_text(f"{name}{suffix}.sql") for suffix in ("", ".0", ".1")
        )
        matches = filter(None, map(_COMPLETE_DEFINITION_PATTERN.fullmatch, versioned))
        return max(
            [(0, unversioned), *((int(match[2]), match[1]) for match in matches)]
        )

    def _write(self, name: str, statement: str) -> None:
        version = self._newest(name)[0] + 1
        self._files.write_text(
            f"{name}.{version % 2}.sql", f"{statement}\n-- version {version}.\n"
        )
