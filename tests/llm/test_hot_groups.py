"""Data skew tests for corpus operators: a third of the documents share the same text and source."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from tallyfield.llm import line_dedup, mixing, sharding, simhash, warc
from tests.test_operators import assert_balanced_partitions

ROWS, COPIES = 4_800, 1_600


@pytest.fixture
def documents(spark, setting) -> DataFrame:
    """Return a skewed corpus, with 16 shuffle partitions and with AQE and automatic broadcast joins disabled."""
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    text = format_string("unremarkable document %d", skewed_key)
    source = skewed_key.cast("string")
    return (
        spark.range(ROWS, numPartitions=16)
        .select("id", text, source)
        .toDF("doc_id", "text", "source")
    )


def test_line_dedup_keeps_one_copy_of_skewed_line(documents):
    deduplicated = line_dedup.drop_common_lines(documents)
    assert_balanced_partitions(deduplicated, ROWS)
    assert deduplicated.filter("text = ''").count() == COPIES - 1


def test_large_duplicate_group_is_labelled_in_balanced_partitions(documents):
    groups = simhash.near_duplicate_groups(documents)
    assert_balanced_partitions(groups, ROWS)
    assert groups.filter("component_id = 0").count() == COPIES


def test_skewed_source_is_mixed_and_sharded_in_balanced_partitions(documents):
    targets = mixing.allocate_token_budget(
        mixing.assign_weights_by_name(mixing.compute_source_sizes(documents), {}, 1.0),
        9,
        max_repeats=2,
    )
    assert_balanced_partitions(
        sharding.assign_shards(mixing.mix_sources(documents, targets), 4), 2 * ROWS
    )


def test_revisit_records_for_one_payload_are_written_in_balanced_partitions(
    spark, documents, tmp_path
):
    warc.write_warc(
        documents, str(tmp_path), page_id="doc_id", url="source", payload="text"
    )
    records = warc.read_warc(spark, str(tmp_path))
    assert_balanced_partitions(records, ROWS)
    assert records.filter("record_type = 'revisit'").count() == COPIES - 1
