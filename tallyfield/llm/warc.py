"""A WARC writer that deduplicates payloads, and a reader that splits files of any size across tasks.

Executors access the archives through ``pyarrow.fs``, so they can be stored on a shared mount, HDFS, S3 or GCS.
"""

import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfield.functions.names import quoted
from tallyfield.llm.warc_format import (
    BLANK_LINE,
    WarcReader,
    GzipMember,
    compress_record,
    format_header,
    parse_header_fields,
    sha1_base32,
)
from tallyfield.operators.lookups import salted_lookup_join
from tallyfield.shared import scratch_table
from tallyfield.sources.direct_lines import split_into_byte_ranges
from tallyfield.sources.files import (
    HadoopFolder,
    resolve_filesystem,
    get_max_split_bytes,
)

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
# WARC extension fields that store the page ids of the source table.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"
# Standard profile URI for a revisit record whose payload duplicates an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20
_MIN_SPLIT_BYTES = 1 << 20


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page: Mapping, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['id'], page['url'], digest))).urn}>"


def _build_page_record(
    page: Mapping, original: Mapping | None, payload: bytes, date: str
) -> bytes:
    digest = sha1_base32(payload)
    http = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page["id"],
    }
    if not original:
        return compress_record(fields, http + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_FIELD: original["id"],
    }
    return compress_record(fields | revisit_fields, http)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden file and rename it, so retries are idempotent and readers never see a partial file."""
    if (first_batch := next(batches, None)) is None:
        return
    task, (fs, base_path), record_count = (
        TaskContext.get(),
        resolve_filesystem(folder),
        0,
    )
    temp_path = f"{base_path}/.attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for batch in chain([first_batch], batches):
            record_count += len(batch)
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS).to_pylist()
                file.write(
                    b"".join(_build_page_record(**row, date=date) for row in rows)
                )
    fs.move(temp_path, f"{base_path}/part-{task.partitionId():05d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int | None = 0,
    date: str = "1970-01-01T00:00:00Z",
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> int:
    """Write one record per row to a new or empty folder, one file per partition, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a
    response and the others become revisit records that refer to it. None writes only responses and avoids the shuffle.

    Text payloads are stored as UTF-8 and null payloads as empty. A null or empty URL becomes ``about:blank``; in other
    URLs, spaces, control characters and non-ASCII characters are percent-encoded. Null ids rank lowest, and rows that
    tie for the largest id are all responses. Other columns are ignored. Empty input produces an empty folder.
    """
    folder = HadoopFolder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    folder.create()
    output_url = folder.encoded_url()
    rows = pages.select(
        struct(
            quoted(page_id).cast("long").alias("id"), quoted(url).alias("url")
        ).alias("page"),
        coalesce(quoted(payload).cast("binary"), lit(b"")).alias("payload"),
    )

    def write_records(records: DataFrame) -> int:
        counts = records.mapInArrow(
            lambda batches: _write_partition(batches, output_url, date), "records long"
        )
        return counts.agg(F.sum("records")).first()[0] or 0

    if min_revisit_bytes is None:
        return write_records(
            rows.withColumn("original", lit(None).cast(rows.schema["page"].dataType))
        )
    hashed = rows.withColumn("content", unhex(sha2("payload", 256)))
    originals = hashed.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("uses")
    )
    with scratch_table(originals.where(col("uses") > 1), "repeated-payloads") as dupes:
        joined = salted_lookup_join(
            hashed,
            dupes,
            ["content"],
            "uses",
            pages.count(),
            col("page"),
            may_broadcast=True,
        )
        is_revisit = (length("payload") >= min_revisit_bytes) & ~col(
            "page.id"
        ).eqNullSafe(col("original.id"))
        return write_records(
            joined.select(
                "page", when(is_revisit, col("original")).alias("original"), "payload"
            )
        )


def _member_to_row(path: str, member: GzipMember) -> dict:
    fields = member.fields
    http_header = None
    payload = member.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = member.block.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        declared_length = parse_header_fields(http_header or b"").get(
            "content-length", ""
        )
        algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        size = int(declared_length) if declared_length.isdecimal() else None
        payload = None
        digest = declared_digest.upper() if algorithm.lower() == "sha1" else None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "path": path,
        "offset": member.start,
        "length": member.end - member.start,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "http_head": (
            None if http_header is None else http_header.decode(errors="replace")
        ),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _iter_record_batches(
    path: str, members: Iterable[GzipMember]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for member in members:
        rows.append(_member_to_row(path, member))
        batch_bytes += len(member.block) + member.end - member.start
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for url, start in zip(*batch.to_pydict().values()):
            fs, path = resolve_filesystem(url)
            with fs.open_input_file(path) as file:
                yield from _iter_record_batches(
                    url, WarcReader(file, url).members(start, start + split_bytes)
                )


def _default_split_bytes(files: DataFrame) -> int:
    spark = files.sparkSession
    total = files.agg(F.sum("file_size")).first()[0] or 0
    return min(
        max(total // spark.sparkContext.defaultParallelism + 1, _MIN_SPLIT_BYTES),
        get_max_split_bytes(spark),
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``.warc.gz`` files at or under a path into a DataFrame with one ``RECORD_SCHEMA`` row per record.

    Files are split into ranges of ``split_bytes``. The default is one range per core, capped at the session's
    ``spark.sql.files.maxPartitionBytes``. Each task scans its range for the gzip magic bytes, validates candidates by
    decoding them, and reads every record that starts in the range, regardless of length. Archives nested in a payload
    are not mistaken for records. A corrupt file fails the job with its name and the offset, and an empty folder yields
    no rows. As in Spark's built-in readers, names that begin with a dot or an underscore are skipped.

    ``payload`` is the content after the HTTP header, and its size and SHA-1 are computed from it. Revisit records have
    no payload, so their declared size and digest are used instead. The keys of ``fields`` are lowercase.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    files = listing.select("_metadata.file_path", "_metadata.file_size")
    split_bytes = split_bytes or _default_split_bytes(files)
    ranges = split_into_byte_ranges(files, split_bytes)
    return ranges.mapInArrow(
        lambda batches: _read_ranges(batches, split_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )
