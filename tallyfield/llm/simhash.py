"""Near-duplicate detection by SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in at least one of ``m`` segments. Each
segment is therefore indexed as a hash table and probed with the small Hamming ball around a fingerprint's value, and
the candidates are verified on all 64 bits. No match is missed. Duplicates share a fingerprint and are searched once.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tallyfield.functions.names import quoted
from tallyfield.llm.columns import apply_in_chunks, text_or_empty
from tallyfield.operators.components import connected_components
from tallyfield.operators.lookups import salted_lookup_join, unique_column_name
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.shared import checkpoint, scratch_table, stored

BITS = 64
HASH_SEED = 42
BUCKET_ROWS = 128
_SHINGLE_BATCH_SIZE = 60_000
# Chunk long texts at word boundaries to avoid holding all their words in memory at once.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text)
    )
    head = list(islice(words, shingle_words))
    shifted = (
        islice(stream, offset, None)
        for offset, stream in enumerate(tee(chain(head, words), len(head)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a BIGINT. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only A-Z are lower-cased. A text with too few words forms one shingle; a null text or one without words gives 0.
    """

    def fingerprint_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            packed = b"".join(
                _fingerprint(text_bytes or b"", shingle_words)
                for text_bytes in chunk.to_pylist()
            )
            yield pa.array(np.frombuffer(packed, "<i8"))

    return apply_in_chunks(fingerprint_chunks, text.cast("binary"), "long")


def as_hex(value: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return lower(lpad(F.hex(value), BITS // 4, "0"))


def _buckets(value: Column, segments: int) -> Column:
    """Return one bucket key per segment, with the segment index in the high bits and its value in the low bits."""
    width = BITS // segments
    parts = (
        shiftrightunsigned(value, index * width).bitwiseAND((1 << width) - 1)
        for index in range(segments)
    )
    return array(*(part + (index << width) for index, part in enumerate(parts)))


def _expand_probe_buckets(entries_df: DataFrame, width: int, radius: int) -> DataFrame:
    """Replicate each row to the buckets within Hamming ``radius``. In a pair, only the higher probes the lower."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]
    exploded_df = entries_df.withColumn("flip", explode(lit(masks)))
    probe_bucket = col("bucket").bitwiseXOR(col("flip"))
    return exploded_df.filter(probe_bucket <= col("bucket")).withColumn(
        "bucket", probe_bucket
    )


def _replicate_across_grid(
    entries_df: DataFrame, grid_df: DataFrame, own: str, other: str
) -> DataFrame:
    """Salt each row on the ``own`` axis of its bucket's grid and replicate it across the ``other`` axis."""
    own_slices = coalesce(own, lit(1))
    other_slices = coalesce(other, lit(1))
    salted_df = entries_df.join(grid_df, "bucket", "left").withColumn(
        own, pmod(xxhash64("fingerprint"), own_slices)
    )
    return salted_df.withColumn(other, explode(sequence(lit(0), other_slices - 1)))


def find_fingerprint_neighbours(
    distinct: DataFrame,
    max_distance: int = 3,
    segments: int = 2,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return adjacency lists (``node``, ``neighbours``) covering every edge between distinct ``fingerprint`` values.

    Two segments keep buckets sparse up to billions of fingerprints; four need fewer probes at larger distances.
    Buckets with more than ``bucket_rows`` entries, and the buckets they probe, are split into a grid of tiles that
    together cover all pairs, so no single task has to collect a skewed bucket.
    """
    if segments not in (2, 4, 8) or max_distance < 0:
        raise ValueError(
            "segments must be 2, 4 or 8, and max_distance must not be negative."
        )
    hamming_ball = BITS // segments, max_distance // segments
    entries_df = distinct.select(
        "fingerprint", explode(_buckets(col("fingerprint"), segments)).alias("bucket")
    )
    skewed_buckets = (
        entries_df.groupBy("bucket").count().filter(col("count") > bucket_rows)
    )
    grid_df = broadcast_if_small(
        _expand_probe_buckets(skewed_buckets, *hamming_ball)
        .groupBy("bucket")
        .agg(
            ceil(F.max(when(col("flip") == 0, col("count"))) / bucket_rows).alias(
                "table_slice"
            ),
            ceil(F.sum("count") / bucket_rows).alias("probe_slice"),
        )
    )
    tile_key = ["bucket", "table_slice", "probe_slice"]
    hash_table = _replicate_across_grid(
        entries_df, grid_df, "table_slice", "probe_slice"
    ).groupBy(*tile_key)
    probes_df = _replicate_across_grid(
        _expand_probe_buckets(entries_df, *hamming_ball),
        grid_df,
        "probe_slice",
        "table_slice",
    )
    # Force a sort-merge join: Spark's size estimate ignores row replication, so it would broadcast the probes.
    candidates_df = probes_df.join(
        hash_table.agg(collect_list("fingerprint").alias("candidates")).hint("merge"),
        tile_key,
    )

    def is_neighbour(candidate: Column) -> Column:
        is_canonical_pair = (col("flip") != 0) | (candidate < col("fingerprint"))
        return is_canonical_pair & (
            bit_count(candidate.bitwiseXOR(col("fingerprint"))) <= max_distance
        )

    adjacency_df = candidates_df.select(
        col("fingerprint").alias("node"),
        F.filter("candidates", is_neighbour).alias("neighbours"),
    )
    return adjacency_df.filter(size("neighbours") > 0)


def _assign_component_representatives(
    distinct: DataFrame, components: DataFrame
) -> DataFrame:
    """Replace each fingerprint's ``first`` document with the first document of its connected component."""
    labelled_df = distinct.join(
        components.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    labelled_df = checkpoint(
        labelled_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    groups_df = checkpoint(
        labelled_df.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("members")
        )
    )
    joined_df = salted_lookup_join(
        labelled_df.drop("first"),
        groups_df,
        ["component"],
        "members",
        distinct.count(),
        col("fingerprint"),
    )
    return checkpoint(joined_df.select("fingerprint", "first", "rows"))


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and ``is_first`` marks the document with that id, with ties broken by text
    hash. Null texts and texts without words have fingerprint 0 and match like any other. Null ids sort last, so
    ``component_id`` is null only if every id in the group is. Long texts are not truncated. Duplicate rows get
    identical results, other columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df = documents.select(
        quoted(doc_id).alias("doc_id"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
        fingerprint(quoted(text), shingle_words).alias("fingerprint"),
    )
    fingerprints_df = stored(fingerprints_df, "fingerprints")
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    with scratch_table(distinct_df, "distinct-fingerprints") as distinct_df:
        representatives_df = _assign_component_representatives(
            distinct_df,
            connected_components(
                find_fingerprint_neighbours(distinct_df, max_distance, segments)
            ),
        )
    joined_df = salted_lookup_join(
        fingerprints_df,
        representatives_df,
        ["fingerprint"],
        "rows",
        fingerprints_df.count(),
        col("doc_id"),
    )
    return joined_df.select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the first row of each group from ``near_duplicate_groups``, with all columns unchanged.

    Exact duplicate rows are deduplicated too, and all null texts and texts without words fall into one group. Empty
    input gives an empty result. Texts are shuffled only to join with the list of duplicates, and not at all if Spark
    broadcasts that list.
    """
    groups_df = near_duplicate_groups(
        documents,
        shingle_words=shingle_words,
        max_distance=max_distance,
        doc_id=doc_id,
        text=text,
    )
    key_col = unique_column_name("identity", documents)
    key_counts_df = groups_df.groupBy(
        struct("doc_id", "text_hash").alias(key_col), "is_first"
    ).count()
    duplicates_df = stored(
        key_counts_df.filter(~col("is_first") | (col("count") > 1)), "near-copies"
    )
    join_key = struct(
        quoted(doc_id).alias("doc_id"), xxhash64(text_or_empty(text)).alias("text_hash")
    )
    keyed_df = documents.withColumn(key_col, join_key)
    deduped_df = keyed_df.join(duplicates_df, key_col, "left_anti")
    if not (tied_first_df := duplicates_df.filter("is_first")).isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(tied_first_df, key_col, "left_semi").dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)
