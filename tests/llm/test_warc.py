import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyfield.llm.warc import read_warc, write_warc
from tallyfield.llm.warc_format import GZIP_MAGIC, WarcReader
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n line\r\ncontent-length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks_by_range(data: bytes, split_bytes: int) -> list[bytes]:
    ranges = (
        WarcReader(pa.BufferReader(data), "test").members(start, start + split_bytes)
        for start in range(0, len(data), split_bytes)
    )
    return [member.block for members in ranges for member in members]


@pytest.mark.parametrize("split", [61, 1000, 8192, 70_001, 10**7])
def test_every_split_size_reads_each_record_once(split):
    # Synthetic payloads that resemble a record boundary: bare gzip magic, non-WARC gzip data, and nested archives.
    random_bytes = random.Random(1).randbytes
    archive = b"".join(make_gzip_member(random_bytes(3000)) for _ in range(50))
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        gzip.compress(b"not a record"),
        make_gzip_member(b"inner"),
        archive,
        b"last",
        make_gzip_member(b"end"),
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [1, 150, 10**6])
def test_corrupt_archive_raises_at_every_split_size(split):
    # Corrupt a synthetic archive in two ways: by truncating it and by overwriting bytes.
    data = b"".join(make_gzip_member(b"record %d" % n) for n in range(8))
    assert len(read_blocks_by_range(data, split)) == 8
    for corrupted in (data[:-3], data[:500] + b"\0" * 9 + data[509:]):
        with pytest.raises(ValueError, match="at byte"):
            read_blocks_by_range(corrupted, split)


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    long_text = generate_text(1, 300_000)
    pages = [
        (1, "https://example.org/a", "<p>é</p>"),
        (5, "https://example.org/b c\r\nWARC-Type: forged", "<p>é</p>"),
        (5, "https://example.org/b c\r\nWARC-Type: forged", "<p>é</p>"),
        (None, None, "<p>é</p>"),
        (2, "", None),
        (3, "https://example.org/empty", ""),
        (4, "https://example.org/long", long_text),
    ]
    output_dir = str(tmp_path / "web é %41 archive")
    assert (
        write_warc(
            with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
            output_dir,
        )
        == 7
    )
    records = read_warc(spark, output_dir, split_bytes=200_000).cache()

    def make_expected_row(
        page_id: str | None, html: str, original_id: str | None
    ) -> tuple:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_type, payload = (
            ("revisit", None) if original_id else ("response", html.encode())
        )
        return page_id, original_id, record_type, payload, len(html.encode()), digest

    id_columns = col("fields")["page-id"], col("fields")["refers-to-page-id"]
    assert_same_rows(
        records.select(
            *id_columns, "record_type", "payload", "payload_bytes", "payload_digest"
        ),
        [
            *(make_expected_row(page_id, "<p>é</p>", "5") for page_id in ("1", None)),
            *[make_expected_row("5", "<p>é</p>", None)] * 2,
            make_expected_row("2", "", "3"),
            make_expected_row("3", "", None),
            make_expected_row("4", long_text, None),
        ],
    )
    rows = records.drop("payload").collect()
    assert {row.fields.get("warc-refers-to") for row in rows} - {None} < {
        row.record_id for row in rows
    }
    assert {"about:blank", "https://example.org/b%20c%0D%0AWARC-Type:%20forged"} < {
        row.url for row in rows
    }
    files = list((tmp_path / "web é %41 archive").iterdir())
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files)
        == 7
    )
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), output_dir)


def test_single_archive_is_split_across_partitions(spark, tmp_path):
    random_bytes = random.Random(2).randbytes
    (tmp_path / "one.warc.gz").write_bytes(
        b"".join(make_gzip_member(random_bytes(30_000)) for _ in range(100))
    )
    partition_ids = [
        partition_id
        for (partition_id,) in read_warc(spark, str(tmp_path))
        .select(spark_partition_id())
        .collect()
    ]
    assert len(partition_ids) == 100 and len(set(partition_ids)) == min(
        3, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("least, revisits", [(None, 0), (5, 0), (4, 29)])
def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, least, revisits
):
    pages = spark.createDataFrame(
        [(n, "https://example.org/", "same") for n in range(30)], PAGES_SCHEMA
    )
    write_warc(pages, str(tmp_path), min_revisit_bytes=least)
    record_types = [
        row.record_type for row in read_warc(spark, str(tmp_path)).collect()
    ]
    assert (len(record_types), record_types.count("revisit")) == (30, revisits)
