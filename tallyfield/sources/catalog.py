"""Catalog tables and views, organized into staging, modelled and reporting layers."""

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfield.schema import KEY
from tallyfield.shared import new_checkpoint_path
from tallyfield.sources.definitions import DefinitionStore
from tallyfield.sources.files import HadoopFolder

_FINGERPRINT_PROPERTY = "tallyfield.built_from"
_REPLACEMENT_SUFFIX = "__next"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use lower-case letters, digits and underscores."
        )
    return name


def is_query(source: str) -> bool:
    """Return whether a source is a SQL query rather than a table or view name."""
    return len(source.split()) > 1


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a table or view by its one- to three-part name, or the result of a SQL query."""
    return spark.sql(source) if is_query(source) else spark.table(source)


def _describe(spark: SparkSession, target: str) -> dict[str, str]:
    return {key: value for key, value, *_ in spark.sql(f"DESCRIBE {target}").collect()}


def get_bucket_count(spark: SparkSession, table: str) -> int | None:
    """Return a table's bucket count, or None if it is not bucketed by the respondent key."""
    metadata = _describe(spark, f"EXTENDED {table}")
    is_bucketed_by_key = (
        tuple(re.findall(r"\w+", metadata.get("Bucket Columns", ""))) == KEY
    )
    return int(metadata["Num Buckets"]) if is_bucketed_by_key else None


class Layer:
    """A catalog database of Parquet tables under one folder, created if it does not exist.

    With ``lasting`` set, the layer is persistent: a later process can reopen it, with or without a metastore.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str, lasting: bool = True
    ):
        self.spark = spark
        self.name = _validate_identifier(name)
        self.folder = HadoopFolder(spark, folder).url()
        persist_definitions = (
            lasting and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        self._definitions = (
            DefinitionStore(spark, name, folder) if persist_definitions else None
        )
        # Dropping a database deletes its location, so table data is stored in sibling folders.
        database_location = f"{self.folder}/_database"
        if not spark.catalog.databaseExists(name):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{own}}",
                own=database_location,
            )
            if self._definitions:
                self._definitions.restore()
        elif not database_location.endswith(
            unquote(urlparse(_describe(spark, f"DATABASE {name}")["Location"]).path)
        ):
            raise ValueError(
                f"The database {name} belongs to another folder than {folder}; choose another name."
            )
        else:
            self._finish_switches()

    def qualified(self, table: str) -> str:
        """Return the database-qualified name of a table or view in this layer."""
        return f"{self.name}.{_validate_identifier(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table or view exists in this layer."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def names(self, pattern: str) -> list[str]:
        """List the table and view names that match a pattern, where ``*`` is a wildcard."""
        rows = self.spark.sql(
            f"SHOW TABLES IN {self.name} LIKE {{pattern}}", pattern=pattern
        ).collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def is_view(self, table: str) -> bool:
        """Return whether an existing catalog object is a view."""
        return (
            _describe(self.spark, f"EXTENDED {self.qualified(table)}")["Type"] == "VIEW"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(table))

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table. Dropping or replacing it leaves the data intact."""
        self.spark.catalog.createTable(
            self.qualified(table),
            HadoopFolder(self.spark, path).url(),
            "parquet",
            schema,
        )
        self._remember(table)

    def create(self, table: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as a new table and read it back. Fails if the table exists."""
        if self.has(table):
            raise FileExistsError(f"The table {self.qualified(table)} exists already.")
        return self.replace(table, df)

    def replace(
        self,
        table: str,
        df: DataFrame,
        num_buckets: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a table that can be rebuilt from upstream, and read it back.

        The old data stays readable until the write completes, and is retained if it fails. The swap is atomic for an
        unpartitioned table with an unchanged layout; otherwise it is a drop and rename, completed on reopening the
        layer if interrupted. Pass ``num_buckets`` if ``df`` has that many partitions by respondent, so readers reuse them.
        """
        name = self.qualified(table)
        replacement_name = self.qualified(table + _REPLACEMENT_SUFFIX)
        writer = df.write.bucketBy(num_buckets, *KEY) if num_buckets else df.write
        options = {
            "format": "parquet",
            "mode": "overwrite",
            "partitionBy": list(partition_by) or None,
        }
        if not self.has(table):
            writer.saveAsTable(name, path=self._path(table), **options)
        else:
            inactive_path = self._idle_path(table)
            writer.saveAsTable(replacement_name, path=inactive_path, **options)
            if not partition_by and self._layout(name) == self._layout(
                replacement_name
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('{_FINGERPRINT_PROPERTY}')"
                )
                self._move(table, inactive_path)
                self.spark.sql(f"DROP TABLE {replacement_name}")
            else:
                self.spark.sql(f"DROP TABLE {name}")
                self._promote(table)
        self._remember(table)
        return self.read(table)

    def swap(self, table: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a table that is the only copy of its data; ``df`` may be derived from it.

        The schema is preserved, so the swap is a single statement and a crash leaves either all old or all new rows.
        """
        inactive_path = self._idle_path(table)
        df.to(self.read(table).schema).write.parquet(inactive_path, mode="overwrite")
        self._move(table, inactive_path)
        self._remember(table)
        return self.read(table)

    def drop(self, table: str) -> None:
        """Drop a table from the catalog if it exists. Its files remain until the name is reused."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        if self._definitions:
            self._definitions.forget(table)

    def declare(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str],
        num_buckets: int | None = None,
    ) -> None:
        """Create an empty partitioned table with dynamic partition overwrite, if it does not exist."""
        HadoopFolder(self.spark, self._path(table)).create()
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(KEY)}) INTO {num_buckets} BUCKETS"
            if num_buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns_ddl}) USING parquet {bucket_clause} "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(partition_by)}) LOCATION {{path}}",
            path=self._path(table),
        )
        self._remember(table)

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Idempotently overwrite the partitions present in ``df``, in a table created by ``declare``."""
        df.select(self.read(table).columns).write.insertInto(
            self.qualified(table), overwrite=True
        )
        self.spark.catalog.refreshTable(self.qualified(table))

    def remove_partition(self, table: str, column: str, value: int) -> None:
        """Delete a partition of a table created by ``declare``. Use only on partitions the calling job wrote."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS PARTITION ({column} = {value:d})"
        )
        HadoopFolder(self.spark, f"{self._path(table)}/{column}={value:d}").remove()

    def publish(self, view: str, query: str) -> DataFrame:
        """Create or replace a view, and read it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        self._remember(view)
        return self.read(view)

    def stamp(self, table: str, fingerprint: str | Mapping[int, str]) -> None:
        """Save a completed table's input fingerprint, or one per year, in its properties. ``replace`` clears it."""
        if isinstance(fingerprint, str):
            properties = {_FINGERPRINT_PROPERTY: fingerprint}
        else:
            properties = {
                f"{_FINGERPRINT_PROPERTY}.{year}": value
                for year, value in fingerprint.items()
            }
        assignments = ", ".join(
            f"'{key}' = {{value{index}}}" for index, key in enumerate(properties)
        )
        sql_params = {
            f"value{index}": value for index, value in enumerate(properties.values())
        }
        if properties:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ({assignments})",
                **sql_params,
            )
            self._remember(table)

    def is_stamped(self, table: str, fingerprint: str) -> bool:
        """Return whether the table exists and its recorded input fingerprint matches."""
        return (
            self.has(table)
            and self._properties(table).get(_FINGERPRINT_PROPERTY) == fingerprint
        )

    def yearly_stamps(self, table: str) -> dict[int, str]:
        """Return a table's recorded input fingerprints by year."""
        properties = (
            (*key.rpartition("."), value)
            for key, value in self._properties(table).items()
        )
        return {
            int(year): value
            for prefix, _, year, value in properties
            if prefix == _FINGERPRINT_PROPERTY
        }

    def _properties(self, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def _layout(self, name: str) -> tuple:
        metadata = _describe(self.spark, f"EXTENDED {name}")
        return (
            self.spark.table(name).dtypes,
            metadata.get("Num Buckets"),
            "# Partition Information" in metadata,
        )

    def _move(self, table: str, path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET LOCATION {{path}}", path=path
        )
        self.spark.catalog.refreshTable(self.qualified(table))

    def _promote(self, table: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table + _REPLACEMENT_SUFFIX)} RENAME TO {self.qualified(table)}"
        )

    def _finish_switches(self) -> None:
        for table in (
            name.removesuffix(_REPLACEMENT_SUFFIX)
            for name in self.names(f"*{_REPLACEMENT_SUFFIX}")
        ):
            if not self.has(table):
                self._promote(table)
                self._remember(table)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def _idle_path(self, table: str) -> str:
        """Return the inactive one of the two locations that a table alternates between."""
        location = _describe(self.spark, f"EXTENDED {self.qualified(table)}").get(
            "Location"
        )
        if location is None:
            raise ValueError(
                f"{self.qualified(table)} is a view, and cannot be replaced by a table."
            )
        return (
            self._path(table)
            if location.endswith(".swap")
            else f"{self._path(table)}.swap"
        )

    def _remember(self, table: str) -> None:
        if self._definitions:
            self._definitions.save(table)


class Warehouse:
    """The staging, modelled and reporting layers under one root folder. Each is created lazily."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "tallyfield",
        lasting: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self._lasting = lasting

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the checkpoint directory, to isolate a run from existing tables."""
        return cls(
            spark,
            new_checkpoint_path(spark, "warehouse"),
            f"run_{uuid.uuid4().hex}",
            lasting=False,
        )

    @cached_property
    def staging(self) -> Layer:
        """The raw interviews for all states."""
        return self._layer("staging")

    @cached_property
    def modelled(self) -> Layer:
        """The entity tables, before and after cleansing."""
        return self._layer("modelled")

    @cached_property
    def reporting(self) -> Layer:
        """The published views and summaries."""
        return self._layer("reporting")

    @property
    def snapshot_folder(self) -> str:
        """The folder where cleansing runs write their audit snapshots."""
        return f"{self.root}/snapshots"

    def open(self) -> list[Layer]:
        """Create or reopen all layers in dependency order, since views read from upstream layers."""
        return [self.staging, self.modelled, self.reporting]

    def find(self, table: str) -> str:
        """Return the qualified name of a table or view in the first layer that contains it."""
        for layer in self.open():
            if layer.has(table):
                return layer.qualified(table)
        raise LookupError(f"The warehouse in {self.root} has no table {table}.")

    def _layer(self, layer: str) -> Layer:
        return Layer(
            self.spark, f"{self.name}_{layer}", f"{self.root}/{layer}", self._lasting
        )
