"""Tests that task count scales with input size while partition size stays bounded."""

import re

from pyspark.sql.functions import col, spark_partition_id

from tallyfield.operators import colocation
from tallyfield.plans.quality import discovery
from tests.comparing import assert_same_rows, collect_rows


def test_deduplicate_for_join_bounds_partition_size(spark):
    row_count = 600_000 * spark.sparkContext.defaultParallelism
    people_df = spark.range(row_count).select(
        col("id").alias("seqno"), (col("id") % 50).alias("_state")
    )
    [deduplicated_df] = colocation.deduplicate_for_join(people_df)
    partition_sizes = [
        size
        for _, size in collect_rows(
            deduplicated_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 450_000


def test_relationship_inference_scales_shuffle_partitions_with_input(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(colocation, "ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(discovery, "checkpoint", lambda df: df.explain() or df)
    people_df = spark.range(1_200).selectExpr("id % 600 AS seqno", "48L AS _state")
    calls_df = spark.range(900).selectExpr(
        "id % 300 AS seqno", "48L AS _state", "id DIV 300 AS slice"
    )
    relationships_df = discovery.infer_table_relationships(
        {"people": people_df, "calls": calls_df}
    )
    partition_counts = re.findall(
        r"Exchange (?!.*holders).*, (\d+)\), [A-Z]", capsys.readouterr().out
    )
    assert sorted(partition_counts) == ["12", "12", "24"]
    expected = [
        ("calls.seqno", "people.seqno", 300, 600, 300, 900, "many_to_one"),
        ("calls.slice", "people.seqno", 3, 600, 3, 900, "many_to_one"),
    ]
    assert_same_rows(relationships_df, expected)
