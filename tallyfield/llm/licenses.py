"""Detect licences by matching digests of their canonical text.

Canonicalisation follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, list numbers, copyright
lines and spelling variants. Any other edit changes the digest, so a modified licence never matches the original.
"""

import hashlib
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_set,
    get,
    inline,
    isnotnull,
    isnull,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyfield.functions.names import quoted
from tallyfield.llm.columns import apply_in_chunks, text_or_empty
from tallyfield.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    LONG_LICENCES,
    LicenseSignature,
    standard_licenses,
)
from tallyfield.operators.sizing import can_broadcast

# Maps spelling variants found in licence texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "no derivatives": "noderivatives",
    "noderivs": "noderivatives",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "share alike": "sharealike",
    "sub licence": "sublicense",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
_VARIANT = re.compile(
    " (" + "|".join(EQUIVALENT_SPELLINGS).replace(" ", r"\s+") + ")(?= )"
)
_LIST_NUMBER = re.compile(r"^\W*(?:\d{1,2}|[a-h]|[ivx]{1,4})[.)]\s+(?=[^\W\d])")
# A leading "copyright" alone is not a notice: a wrapped line may start with "copyright holders be liable".
_COPYRIGHT_LINE = re.compile(
    r"\W*?(?:©|\(c\)\s*\d{4}|copyright\b[\s:]*(?:\(c\)|©|\d{4}|[<\[{]))"
)
_PREFIX_LENGTH = 12
_PASSAGES_SCHEMA = "array<struct<passage: string, first_line: int, last_line: int>>"


class _SeparatorTable(dict):
    """A lazily populated translation table that maps everything except letters, marks and digits to a space."""

    def __missing__(self, code_point: int) -> int:
        self[code_point] = (
            code_point
            if unicodedata.category(chr(code_point))[0] in "LMN"
            else ord(" ")
        )
        return self[code_point]


_SEPARATOR_TABLE = _SeparatorTable()


def canonicalise_lines(text: str) -> list[str]:
    """Return each line in canonical form, with one space after every word. Copyright lines become empty."""
    lines = []
    for line in (
        unicodedata.normalize("NFKC", text)
        .casefold()
        .replace("&", " and ")
        .splitlines()
    ):
        words = (
            []
            if _COPYRIGHT_LINE.match(line)
            else _LIST_NUMBER.sub("", line).translate(_SEPARATOR_TABLE).split()
        )
        lines.append(" ".join(words))
    return _normalise_spelling(lines)


def _normalise_spelling(lines: list[str]) -> list[str]:
    def replace_variant(match: re.Match) -> str:
        return (
            " "
            + EQUIVALENT_SPELLINGS[" ".join(match[1].split())]
            + "\n" * match[1].count("\n")
        )

    normalised = map(
        str.strip,
        _VARIANT.sub(replace_variant, " " + " \n ".join(lines) + " ").split("\n"),
    )
    return [line and line + " " for line in normalised]


def canonical_digest(canonical: str) -> str:
    """Return the SHA-256 hex digest of a canonical text."""
    return hashlib.sha256(canonical.encode()).hexdigest()


def describe(identifier: str, wording: str) -> LicenseSignature:
    """Build the signature of a licence text, which must have at least 12 characters in canonical form."""
    canonical = "".join(canonicalise_lines(wording))
    if len(canonical) < _PREFIX_LENGTH:
        raise ValueError(
            f"The text of {identifier} is too short to identify a licence."
        )
    return LicenseSignature(
        identifier,
        canonical[:_PREFIX_LENGTH],
        len(canonical),
        canonical_digest(canonical),
    )


def _build_catalogue(known: Iterable[tuple[str, str]] | None) -> list[LicenseSignature]:
    if known is None:
        return [*_build_catalogue(standard_licenses()), *LONG_LICENCES]
    return sorted(set(starmap(describe, known)))


def _hash_candidate_passages(
    text: str, lengths_by_prefix: Mapping[str, Sequence[int]]
) -> list[tuple[str, int | None, int | None]]:
    """Hash the full text, then each line range whose prefix and length match a known licence text."""
    lines = canonicalise_lines(text)
    canonical = "".join(lines)
    end_offsets = list(accumulate(map(len, lines)))
    line_by_end = {
        end: line_no
        for line_no, (line, end) in enumerate(zip(lines, end_offsets), 1)
        if line
    }
    passages = [(canonical_digest(canonical), None, None)]
    start = 0
    for end, line_no in line_by_end.items():
        for length in lengths_by_prefix.get(
            canonical[start : start + _PREFIX_LENGTH], ()
        ):
            if start + length in line_by_end:
                passages.append(
                    (
                        canonical_digest(canonical[start : start + length]),
                        line_no,
                        line_by_end[start + length],
                    )
                )
        start = end
    return passages


def scan_licenses(
    documents: DataFrame,
    known: Iterable[tuple[str, str]] | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Match each document's full text and line ranges against the ``known`` (identifier, text) pairs.

    Returns one row per document: ``doc_id``, the ``digest`` of its canonical text, ``whole_text_license`` if the full
    text matches, ``matches`` with the first and last line (1-based) of every match, and the sorted ``licenses``. "All
    rights reserved" is listed in ``licenses`` only if nothing else matches. A document that is itself a licence lists
    only that licence, regardless of any sample notices it quotes.

    Null, empty and unlicensed texts get empty arrays. Rows are deduplicated by id and text, and null is treated as a
    regular id. A text registered under several identifiers gets all of them, with the first as its
    ``whole_text_license``. Texts are never truncated, other columns are ignored, and empty input produces empty
    output.
    """
    spark = documents.sparkSession
    catalogue = _build_catalogue(known)
    lengths_by_prefix = defaultdict(set)
    for entry in catalogue:
        lengths_by_prefix[entry.opening].add(entry.length)

    def hash_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        passage_type = pa.struct(
            {"passage": pa.string(), "first_line": pa.int32(), "last_line": pa.int32()}
        )
        for chunk in chunks:
            texts = (raw.decode(errors="replace") for raw in chunk.to_pylist())
            yield pa.array(
                [_hash_candidate_passages(doc, lengths_by_prefix) for doc in texts],
                pa.list_(passage_type),
            )

    columns = {
        "license": [entry.license for entry in catalogue],
        "passage": [entry.digest for entry in catalogue],
    }
    digests = spark.createDataFrame(
        pa.table(columns, pa.schema({name: pa.string() for name in columns}))
    )
    digests = broadcast(digests) if can_broadcast(digests, len(catalogue)) else digests
    scanned = documents.select(
        quoted(doc_id).alias("doc_id"),
        xxhash64(text_or_empty(text)).alias("raw"),
        apply_in_chunks(
            hash_chunks, text_or_empty(text).cast("binary"), _PASSAGES_SCHEMA
        ).alias("passages"),
    )
    passages = scanned.select(
        "doc_id",
        "raw",
        col("passages")[0]["passage"].alias("digest"),
        inline("passages"),
    )
    joined = passages.join(digests, "passage", "left")

    match = when(
        isnotnull("license") & isnotnull("first_line"),
        struct("first_line", "last_line", "license"),
    )
    aggregated = joined.groupBy("doc_id", "raw", "digest").agg(
        sort_array(collect_set(when(isnull("first_line"), col("license")))).alias(
            "whole"
        ),
        sort_array(collect_set(match)).alias("matches"),
    )
    detected = sort_array(array_distinct("matches.license"))
    granted = array_remove(detected, ALL_RIGHTS_RESERVED)
    licenses = (
        when(size("whole") > 0, col("whole"))
        .when(size(granted) > 0, granted)
        .otherwise(detected)
    )
    return aggregated.select(
        "doc_id",
        "digest",
        get("whole", 0).alias("whole_text_license"),
        "matches",
        licenses.alias("licenses"),
    )
