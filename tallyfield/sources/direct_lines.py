"""Direct file reads that Spark's text source does not support: first line only, and files it treats as hidden."""

import codecs
import io
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence

from tallyfield.sources.files import resolve_filesystem

_LINES_PER_BATCH = 10_000


def _iter_lines_in_range(url: str, start: int, end: int) -> Iterator[str]:
    """Yield the lines that start in a byte range. Compressed files are not splittable, so the first range yields all."""
    filesystem, path = resolve_filesystem(url)
    with filesystem.open_input_stream(path) as stream:
        is_compressed = isinstance(stream, pa.CompressedInputStream)
        if is_compressed and start:
            return
        with io.BufferedReader(
            filesystem.open_input_file(path) if start else stream
        ) as file:
            offset = file.seek(start - 1) + len(file.readline()) if start else 0
            while (is_compressed or offset < end) and (line := file.readline()):
                line_bytes = line if offset else line.removeprefix(codecs.BOM_UTF8)
                yield line_bytes.removesuffix(b"\n").removesuffix(b"\r").decode(
                    errors="replace"
                )
                offset += len(line)


def read_first_lines(files_df: DataFrame) -> DataFrame:
    """Add the first line of each ``file_path`` as ``line_text``. Executors read only that line."""

    def read_batch(urls: pa.Array) -> pa.Array:
        return pa.array(
            [next(_iter_lines_in_range(url, 0, 1), None) for url in urls.to_pylist()],
            pa.string(),
        )

    return files_df.withColumn(
        "line_text", arrow_udf(read_batch, "string").asNondeterministic()("file_path")
    )


def read_all_lines(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Read files by byte range, returning ``line_text``, ``file_path`` and ``file_block_start`` for each line."""

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url, start in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            for lines in batched(
                _iter_lines_in_range(url, start, start + split_bytes), _LINES_PER_BATCH
            ):
                metadata = {
                    "file_path": pa.repeat(url, len(lines)),
                    "file_block_start": pa.repeat(start, len(lines)),
                }
                yield pa.record_batch({"line_text": lines, **metadata})

    return split_into_byte_ranges(files_df, split_bytes).mapInArrow(
        read_ranges, "line_text string, file_path string, file_block_start long"
    )


def split_into_byte_ranges(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Split files by ``file_size`` into byte ranges (``file_path``, ``start``), with about one range per partition."""
    start_offsets = explode(
        sequence(lit(0), col("file_size") - 1, lit(split_bytes))
    ).alias("start")
    ranges_df = files_df.filter(col("file_size") > 0).select("file_path", start_offsets)
    return ranges_df.repartitionByRange(max(ranges_df.count(), 1), "file_path", "start")
