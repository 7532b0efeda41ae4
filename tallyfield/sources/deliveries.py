"""Yearly CSV deliveries, where each file has its own header.

A delivery folder is laid out as ``<year>/<file>``. A file may also be a folder of part files that each start with the
header, and either level may use Hive-style partition naming (``survey_year=2011/file_name=a.csv``). Names may start
with an underscore. Dotfiles and Hadoop writer markers are ignored.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    first,
    floor,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    parse_url,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sequence,
    split,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)

from tallyfield.operators.shaping import literal_rows, union_all
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.sources import direct_lines
from tallyfield.sources.files import HadoopFolder, get_max_split_bytes
from tallyfield.sources.tables import build_file_stream_reader

LINES_PER_PART = 200_000
_WRITER_MARKERS = ("_SUCCESS", "_temporary", "_spark_metadata")
_STRETCH_BYTES = 1024**3
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def _header_candidate() -> Column:
    """Return the line if it contains the key column name, else null, so header detection compares only a few lines."""
    line = col("line_text")
    return when(line.ilike("%seqno%"), line).alias("header")


def _find_headers(
    lines_df: DataFrame, file_keys: Sequence[str], position: Column
) -> DataFrame:
    """Return each file's first ``line_no`` and that line as ``header`` (null if it is not a header)."""
    candidates_df = lines_df.select(
        *file_keys, _header_candidate(), position.alias("line_no")
    )
    earliest_df = candidates_df.groupBy(*file_keys, "header").agg(
        F.min("line_no").alias("line_no")
    )
    return earliest_df.groupBy(*file_keys).agg(
        min_by("header", "line_no").alias("header"), F.min("line_no").alias("line_no")
    )


def get_archived_headers(archive_df: DataFrame) -> DataFrame:
    """Return the header of each file in a table of numbered lines."""
    return _find_headers(archive_df, ["survey_year", "file_name"], col("line_no")).drop(
        "line_no"
    )


def restore_files(
    archive_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> "Deliveries":
    """Write a table of numbered lines as CSV files to a delivery folder, which must not already contain them.

    Large files are written by multiple tasks, as part files that each start with the header.
    """
    partition_cols = ["survey_year", "file_name", "part"]
    lines_df = archive_df.withColumn("part", floor(col("line_no") / lines_per_part))
    file_window = Window.partitionBy("survey_year", "file_name").orderBy("part")
    extra_headers_df = (
        _find_headers(lines_df, partition_cols, col("line_no"))
        .select(
            *partition_cols,
            (col("line_no") - 1).alias("line_no"),
            when(
                row_number().over(file_window) > 1, first("header").over(file_window)
            ).alias("line_text"),
        )
        .dropna(subset=["line_text"])
    )
    sorted_df = (
        lines_df.unionByName(extra_headers_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    sorted_df.drop("line_no").write.mode("append").partitionBy(*partition_cols).text(
        folder, lineSep="\r\n"
    )
    return Deliveries(archive_df.sparkSession, folder)


def restore_with_original_names(archive_df: DataFrame, folder: str) -> "Deliveries":
    """Run ``restore_files`` into an empty folder, renaming ``file_name=a.csv`` to ``a.csv`` where the name is safe."""
    root = HadoopFolder(archive_df.sparkSession, folder)
    if root.names():
        raise FileExistsError(f"{folder} is not empty.")
    deliveries = restore_files(archive_df, folder)
    for year_folder in (
        HadoopFolder(deliveries.spark, f"{folder}/{name}") for name in root.names()
    ):
        for partition_name in year_folder.names():
            if (
                match := re.fullmatch(r"file_name=(\w[\w .+-]*)", partition_name)
            ) and match[1] not in _WRITER_MARKERS:
                year_folder.rename(partition_name, match[1])
    return deliveries


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _with_file_metadata(text: DataFrame) -> DataFrame:
    line = col("value")
    return text.select(
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
    )


class DeliveredLines(NamedTuple):
    """Lines with their ``file_path`` and ``file_block_start``, plus each file's ``file_size`` and ``header``."""

    lines: DataFrame
    files: DataFrame

    @classmethod
    def scanned(cls, lines_df: DataFrame) -> "DeliveredLines":
        """Detect the headers from the lines themselves, at the cost of an extra scan."""
        first_blocks_df = lines_df.filter(col("file_block_start") == 0)
        return cls(
            lines_df,
            _find_headers(
                first_blocks_df,
                ["file_path", "file_size"],
                monotonically_increasing_id(),
            ),
        )


class Deliveries:
    """A delivery folder. Files are read as splittable text, so multiple tasks can read a large file in parallel."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def years(self) -> list[int]:
        """List the years that have a folder."""
        return sorted(set(self._year_folders().values()))

    def require(self, years: Sequence[int]) -> None:
        """Raise ``FileNotFoundError`` if any of the given years has no folder."""
        if missing_years := sorted(set(years).difference(self.years())):
            raise FileNotFoundError(f"{self.folder} has no folder for {missing_years}.")

    def lines(self, years: Sequence[int]) -> DeliveredLines:
        """Read all lines for the given years. If tasks can open files directly, header detection reads one line each."""
        lines_df = _with_file_metadata(
            self.spark.read.text(self._folders_of(years), **_READ_OPTIONS)
        )
        if not HadoopFolder(self.spark, self.folder).opens_in_tasks():
            self.refuse_underscored(years)
            return DeliveredLines.scanned(lines_df)
        listing_df, *hidden_listing_dfs = self._listings(years)
        hidden_line_dfs = [
            direct_lines.read_all_lines(files_df, get_max_split_bytes(self.spark))
            for files_df in hidden_listing_dfs
        ]
        files_df = direct_lines.read_first_lines(
            union_all([listing_df, *hidden_listing_dfs])
        )
        return DeliveredLines(
            union_all([lines_df, *hidden_line_dfs]),
            files_df.select("file_path", "file_size", _header_candidate()),
        )

    def arriving_lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the lines of all years as a stream. Files must be added atomically, e.g. by a rename."""
        self.refuse_underscored(self.years())
        return _with_file_metadata(
            build_file_stream_reader(self.spark, files_per_batch).text(
                self.folder, **_READ_OPTIONS
            )
        )

    def refuse_underscored(self, years: Sequence[int]) -> None:
        """Raise ``ValueError`` if the given years contain underscore-prefixed files, which Spark's readers skip."""
        if hidden_files := self._underscored(years):
            raise ValueError(
                f"{unquote(min(hidden_files))} cannot be read here unless its name loses the leading underscore."
            )

    def fingerprints(self, years: Sequence[int]) -> dict[int, str]:
        """Return a fingerprint for each year with files. It changes when a file is added, removed or rewritten."""
        files_df = union_all(self._listings(years))
        year, _ = self._year_and_name(col("file_path"))
        yearly_stats = (
            files_df.groupBy(year)
            .agg(F.count("*"), bit_xor(xxhash64(*files_df.columns)))
            .collect()
        )
        return {
            year: f"{count} files, listing {digest}"
            for year, count, digest in yearly_stats
        }

    def with_headers(
        self, delivered_lines: DeliveredLines, **per_file_cols: Column
    ) -> DataFrame:
        """Add ``survey_year``, ``file_name`` and ``header`` to each line, excluding files outside a year folder.

        ``per_file_cols`` are additional columns derived from ``header``; they are evaluated once per file.
        """
        lines_df, files_df = delivered_lines
        # One row per byte range of a file, so a large file does not skew the join if this is too big to broadcast.
        file_ranges_df = files_df.select(
            "file_path",
            explode(sequence(lit(0), floor(col("file_size") / _STRETCH_BYTES))).alias(
                "stretch"
            ),
            *self._year_and_name(col("file_path")),
            "header",
            *[column.alias(name) for name, column in per_file_cols.items()],
        )
        keyed_lines_df = lines_df.withColumn(
            "stretch", floor(col("file_block_start") / _STRETCH_BYTES)
        )
        # Filter after the join; otherwise Spark infers the same filter on the lines side and parses every line's path.
        return keyed_lines_df.join(
            broadcast_if_small(file_ranges_df), ["file_path", "stretch"]
        ).dropna(subset=["survey_year"])

    def _underscored(self, years: Sequence[int]) -> dict[str, tuple[int, int]]:
        hidden_files = (
            file
            for folder in self._folders_of(years)
            for file in HadoopFolder(self.spark, folder).sizes("_*").items()
        )
        depth = HadoopFolder(self.spark, self.folder).encoded_url().count("/") + 2
        return {
            url: stats
            for url, stats in hidden_files
            if url.split("/")[depth] not in _WRITER_MARKERS
        }

    def _listings(self, years: Sequence[int]) -> list[DataFrame]:
        """Return Spark's file listing, followed by a listing of underscore-prefixed files if there are any."""
        columns = "file_path", "file_size", "modified"
        listing_df = self.spark.read.load(
            self._folders_of(years), "binaryFile", recursiveFileLookup=True
        )
        listing_df = listing_df.select(
            "_metadata.file_path", "length", unix_millis("modificationTime")
        ).toDF(*columns)
        hidden_files = [
            (url, *stats) for url, stats in self._underscored(years).items()
        ]
        return (
            [
                listing_df,
                literal_rows(self.spark, hidden_files, *columns).to(listing_df.schema),
            ]
            if hidden_files
            else [listing_df]
        )

    def _year_and_name(self, file_url: Column) -> list[Column]:
        path_segments = split(parse_url(file_url, lit("PATH")), "/")
        depth = HadoopFolder(self.spark, self.folder).depth()
        year, name = (
            _percent_decode(get(path_segments, depth + level)) for level in (1, 2)
        )
        escaped_name = regexp_extract(name, "^file_name=(.*)", 1)
        return [
            regexp_replace(year, "^survey_year=", "")
            .try_cast("long")
            .alias("survey_year"),
            when(escaped_name != "", _percent_decode(escaped_name))
            .otherwise(name)
            .alias("file_name"),
        ]

    def _year_folders(self) -> dict[str, int]:
        matches = (
            re.fullmatch(r"(?:survey_year=)?(-?\d+)", name)
            for name in HadoopFolder(self.spark, self.folder).names()
        )
        return {
            f"{self.folder}/{match[0]}": int(match[1]) for match in matches if match
        }

    def _folders_of(self, years: Sequence[int]) -> list[str]:
        return [
            folder for folder, year in self._year_folders().items() if year in years
        ]
