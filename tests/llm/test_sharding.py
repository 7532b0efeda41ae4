from math import isqrt

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyfield.llm.sharding import assign_shards, shuffled_position, write_shards
from tallyfield.operators.numbering import add_row_index
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    document,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
)


def reference_position(index: int, num_rows: int, seed: int) -> int:
    radix = isqrt(num_rows - 1) + 1
    while True:
        for round_number in range(1, 7):
            left, right, round_hash = *divmod(index, radix), 42
            for value in (seed, round_number, right):
                round_hash = xxhash.xxh64_intdigest(
                    value.to_bytes(8, "little"), round_hash
                )
            index = (
                right * radix + (left + (round_hash + 2**63) % 2**64 - 2**63) % radix
            )
        if index < num_rows:
            return index


@pytest.mark.parametrize("rows", [1, 2, 5, 64, 962])
def test_shuffled_positions_match_reference_permutation(spark, rows):
    actual = spark.range(rows).select(
        "id", shuffled_position(spark, col("id"), rows, seed=7)
    )
    expected = [(index, reference_position(index, rows, 7)) for index in range(rows)]
    assert_same_rows(actual, expected)
    assert sorted(position for _, position in expected) == list(range(rows))


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark, tmp_path):
    documents = make_documents_df(
        spark, [document(3 * n, "the same text") for n in range(1003)]
    )
    assigned = assign_shards(documents, 16)
    assert_same_rows(
        assigned.select("shard", "slot"), [(n % 16, n // 16) for n in range(1003)]
    )
    assert (
        assigned.filter("doc_id != 3 * row_number").isEmpty()
        and abs(assigned.corr("doc_id", "slot")) < 0.1
    )
    assert "Python" not in get_physical_plan(assigned)
    assert_same_rows(assign_shards(documents.repartition(9), 16), assigned)
    assert assign_shards(documents, 16, seed=1).intersect(assigned).count() < 10

    write_shards(assigned, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(63))


def test_handles_edge_cases_and_conflicting_columns(spark):
    assigned = assign_shards(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents())),
        4,
    )
    assert_same_rows(
        assigned.select("doc_id", "text"),
        [row[:2] for row in make_edge_case_documents()],
    )
    assert_same_rows(
        assigned.select("shard", "slot"),
        [(n % 4, n // 4) for n in range(len(make_edge_case_documents()))],
    )
    assert_extra_columns_preserved(assigned, {"shard", "slot"})


def test_row_indexing_spreads_tied_sort_keys_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    indexed, num_rows = add_row_index(
        spark.range(0, 8000, 1, 8).select((col("id") * 0).alias("x")), [col("x")], "n"
    )
    assert sorted(row.n for row in indexed.collect()) == list(range(num_rows))
    assert (
        indexed.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 3000
    )
