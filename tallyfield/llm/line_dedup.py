"""Removing lines that many documents share, such as menus and footers, with built-in functions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyfield.functions.names import quoted
from tallyfield.llm.columns import WHITESPACE, text_or_empty, flatten_struct
from tallyfield.operators.lookups import salted_lookup_join, unique_column_name
from tallyfield.shared import scratch_table, stored

# Two hashes under different seeds identify a line. Among trillions of lines, one alone would collide.
_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]


def _lower_ascii(line: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is much faster than ``translate``, and does the same to pure ASCII."""
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )


def _hash_lines(
    documents: DataFrame, identity: Column, lines: Column, min_length: int
) -> DataFrame:
    """One narrow row for each line that is long enough to be dropped."""
    split = documents.select(identity.alias("identity"), lines.alias("lines"))
    exploded = split.select("identity", posexplode("lines").alias("position", "line"))
    stripped = btrim("line", lit(WHITESPACE))
    keyed = exploded.filter(length(stripped) >= min_length).withColumn(
        "key", _lower_ascii(stripped)
    )
    hashes = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_HASH_COLUMNS)
    )
    return keyed.select("identity", "position", *hashes)


def _positions_to_drop(
    hashed: DataFrame, min_documents: int, keep_one: bool
) -> DataFrame:
    """``identity`` and the ``positions`` that go, for each document that loses a line."""
    holder = col("identity.doc_id")
    per_document = hashed.groupBy(*_LINE_HASH_COLUMNS, holder.alias("holder")).count()
    counted = per_document.groupBy(*_LINE_HASH_COLUMNS).agg(
        count("*").alias("documents"),
        F.sum("count").alias("uses"),
        F.max("holder").alias("keeper"),
    )
    with scratch_table(
        counted.filter(col("documents") >= min_documents), "common-lines"
    ) as common:
        found = salted_lookup_join(
            hashed,
            common,
            _LINE_HASH_COLUMNS,
            "uses",
            hashed.count(),
            struct("identity", "position"),
            "inner",
        )
        dropped = found.filter(~holder.eqNullSafe(col("keeper"))) if keep_one else found
        return stored(
            dropped.groupBy("identity").agg(collect_set("position").alias("positions")),
            "dropped-lines",
        )


def drop_common_lines(
    documents: DataFrame,
    *,
    min_documents: int = 3,
    min_length: int = 20,
    keep_one: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rewrite ``text`` without its common lines, and add ``n_lines`` (before) and ``n_dropped``.

    Lines are compared with blanks stripped at both ends and A-Z lower-cased. One of at least ``min_length`` code points
    is common if at least ``min_documents`` documents hold it. With ``keep_one``, the largest id that holds it keeps it.

    Every row is returned. A null or empty text is one empty line and becomes empty, as does a text that loses all
    lines. Rows that share an id count as one document and are each rewritten; null is one such id, below all others.
    Other columns pass through unless they are named like a result, and an empty table stays empty. Lines of any length
    are counted as hashes, and the texts are shuffled once at most, to meet their list of positions.
    """
    own_identity = struct(
        quoted(doc_id).alias("doc_id"), xxhash64(text_or_empty(text)).alias("text_hash")
    )
    own_lines = F.split(text_or_empty(text), "\n")
    with scratch_table(
        _hash_lines(documents, own_identity, own_lines, min_length), "hashed-lines"
    ) as hashed:
        drops = _positions_to_drop(hashed, min_documents, keep_one)

    identity, positions, lines, counts = (
        unique_column_name(name, documents)
        for name in ("who", "gone", "lines", "counts")
    )
    joined = documents.withColumn(identity, own_identity).join(
        drops.toDF(identity, positions), identity, "left"
    )
    staying = array_except(sequence(lit(0), size(lines) - 1), positions)
    rebuilt = array_join(
        transform(staying, lambda position: col(lines)[position]), "\n"
    )
    tally = struct(
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(positions), lit(0)).cast("long").alias("n_dropped"),
    )
    rewritten = joined.withColumn(lines, own_lines).withColumns(
        {
            text: when(isnull(positions), text_or_empty(text)).otherwise(rebuilt),
            counts: tally,
        }
    )
    return flatten_struct(rewritten.drop(identity, positions, lines), counts)
