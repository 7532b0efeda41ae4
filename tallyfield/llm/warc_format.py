"""Serialise WARC 1.1 records as individual gzip members and locate them from any offset in a file."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 1 << 22
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
# Deflate stores incompressible data verbatim, in blocks of at most this size. An archive nested in a record's payload
# can therefore expose valid gzip members, but never a contiguous run of them longer than this.
_MAX_STORED_BLOCK_BYTES = 0xFFFF


class GzipMember(NamedTuple):
    """A WARC record and the byte range of its gzip member. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields of a WARC or HTTP header, unfolding continuation lines."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Compress one WARC record into a gzip member."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    return zlib.compress(
        format_header("WARC/1.1", header_fields) + block + BLANK_LINE, wbits=_GZIP_WBITS
    )


class WarcReader:
    """Reads an open ``.warc.gz`` file through a small buffer, keeping one record in memory at a time."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield records that start in a byte range, reading past ``end`` if needed. Raise ValueError on corruption."""
        offset = self._first_start(start, end) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size):
            member = self._require(offset)
            yield member
            offset = member.end
        # The next range would skip its first records if corrupt data closely followed them, so raise the error here.
        if (corrupt_offset := self._break_in_run(offset)) is not None:
            self._require(corrupt_offset)

    def _read(self, offset: int, length: int) -> bytes:
        if (
            not self._buffer_start
            <= offset
            <= min(offset + length, self._size)
            <= self._buffer_end()
        ):
            self._buffer_start = offset
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]

    def _buffer_end(self) -> int:
        return self._buffer_start + len(self._buffer)

    def _first_start(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, min(end, self._size), _INFLATE_BYTES):
            data = self._read(
                chunk_start,
                min(_INFLATE_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1,
            )
            magic_index = -1
            while (magic_index := data.find(GZIP_MAGIC, magic_index + 1)) >= 0:
                if self._break_in_run(chunk_start + magic_index) is None:
                    return chunk_start + magic_index
        return None

    def _break_in_run(self, start: int) -> int | None:
        """Return the offset of an invalid member close enough to rule out ``start`` as a record boundary, or None."""
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if (member := self._decode(offset)) is None:
                return offset
            offset = member.end
        return None

    def _require(self, offset: int) -> GzipMember:
        if (member := self._decode(offset)) is None:
            raise ValueError(
                f"{self._name} has no gzip member with one whole WARC record at byte {offset}."
            )
        return member

    def _decode(self, start: int) -> GzipMember | None:
        """Return the member at ``start``, or None if its gzip header, WARC header, length or checksum is invalid."""
        inflater = zlib.decompressobj(_GZIP_WBITS)
        record = bytearray()
        offset = start
        fields = None
        block_start = 0
        max_length = _MAX_HEADER_BYTES
        try:
            while (
                not inflater.eof and offset < self._size and len(record) <= max_length
            ):
                data = self._read(offset, _INFLATE_BYTES)
                record += inflater.decompress(data)
                offset += len(data) - len(inflater.unused_data)
                if not b"WARC/".startswith(record[:5]):
                    return None
                if fields is None and (header_end := record.find(BLANK_LINE)) >= 0:
                    fields, block_start = parse_header_fields(
                        record[:header_end]
                    ), header_end + len(BLANK_LINE)
                    max_length = (
                        block_start + int(fields["content-length"]) + len(BLANK_LINE)
                    )
        except (zlib.error, KeyError, ValueError):
            return None
        if fields is None or not inflater.eof or len(record) != max_length:
            return None
        return GzipMember(
            start, offset, fields, bytes(record[block_start : -len(BLANK_LINE)])
        )
