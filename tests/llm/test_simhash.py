import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from tallyfield.llm.simhash import (
    as_hex,
    drop_near_duplicates,
    near_duplicate_groups,
    find_fingerprint_neighbours,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], f"{value:016x}", min_id)
        for row, value, min_id in zip(rows, fingerprints, min_ids)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge-case documents, a chain of one-word edits, and exact duplicates making up a third of all rows."""
    words = generate_text(1, 400).split()
    edit_chain = []
    for step in range(60):
        words[step * 6] = f"changed{step}"
        edit_chain.append(document(200 - step, " ".join(words)))
    return [
        *make_edge_case_documents(),
        *edit_chain,
        *(document(1000 + n, generate_text(2).upper()) for n in range(40)),
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows):
    groups = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        groups.select("doc_id", as_hex(col("fingerprint")), "component_id"),
        reference_groups(rows),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [*make_edge_case_documents(), document(20, generate_text(7, 70_000, 35))]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(n,) for n in (1, 4, 5, 6, 7, 8, 9, 9, -(2**63), None)],
    )
    assert_extra_columns_preserved(deduplicated)


@pytest.mark.parametrize(
    "distance, segments, bucket_rows", [(3, 2, 128), (3, 2, 3), (6, 4, 5), (0, 2, 3)]
)
def test_finds_all_neighbours_in_oversized_buckets(
    spark, distance, segments, bucket_rows
):
    rng, values = random.Random(5), set()
    for centre in (0, -1, 0x1234_5678_9ABC_DEF0):
        for _ in range(120):
            flipped = centre ^ sum(
                1 << bit
                for bit in rng.sample([0, 1, 7, 20, 31, 32, 33, 40, 50, 62, 63], 4)
            )
            values.add((flipped + 2**63) % 2**64 - 2**63 ^ rng.randint(0, 1) << 9)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    adjacency = find_fingerprint_neighbours(
        fingerprints, distance, segments, bucket_rows
    ).collect()
    expected = {
        frozenset((a, b))
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert {
        frozenset((row.node, neighbour))
        for row in adjacency
        for neighbour in row.neighbours
    } == expected
