"""Probes, edges and labels in near-duplicate detection scale with the corpus, so they must never be broadcast."""

import re

import pytest

import corpus_pipeline
from tallyfield.llm import queries, simhash
from tallyfield.operators.components import connected_components
from tallyfield.shared import checkpoint
from tests.comparing import assert_same_rows
from tests.llm.corpus import document, make_documents_df, generate_text
from tests.llm.test_simhash import reference_groups


@pytest.fixture
def documents(spark):
    """Return a corpus of 20 synthetic texts, each appearing twice."""
    return make_documents_df(
        spark, [document(doc_id, generate_text(doc_id % 20)) for doc_id in range(40)]
    )


@pytest.fixture
def probe_joins(monkeypatch, capsys, setting) -> list[str]:
    """Record the strategy of each probe join under Spark's default broadcast threshold."""
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    join_strategies = []
    original_connected_components = simhash.connected_components

    def record_join_strategies(edges):
        # Adaptive query execution (AQE) only finalises the join strategy at runtime.
        edges.collect()
        edges.explain()
        final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
        join_strategies.extend(
            re.findall(r"(\w+Join) \[bucket\S+ table_slice", final_plan)
        )
        return original_connected_components(edges)

    monkeypatch.setattr(simhash, "connected_components", record_join_strategies)
    return join_strategies


def test_pipeline_drops_near_duplicates_without_broadcasting_probes(
    spark, documents, probe_joins
):
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert probe_joins == ["SortMergeJoin"]
    assert_same_rows(deduplicated.select("doc_id"), [(doc_id,) for doc_id in range(20)])


def test_simhash_groups_does_not_broadcast_probes(
    spark, documents, probe_joins, tmp_path
):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    groups = queries.simhash_groups(spark, str(tmp_path))
    assert probe_joins == ["SortMergeJoin"]
    assert_same_rows(
        groups.select("doc_id", "component_id"),
        [(doc_id, doc_id % 20) for doc_id in range(40)],
    )


@pytest.fixture
def broadcasts_behind(monkeypatch, capsys, setting):
    """Return a function listing the broadcasts for a result and its checkpoints, excluding bounded hot-key lists."""
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    broadcasts = []

    def record_broadcasts(df):
        checkpointed = checkpoint(df)
        df.explain()
        final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
        broadcasts.extend(re.findall(r"BroadcastExchange .*\n(.*)", final_plan))
        return checkpointed

    def get_unexpected_broadcasts(result) -> list[str]:
        record_broadcasts(result)
        assert any(" AS slices#" in plan_node for plan_node in broadcasts)
        return [plan_node for plan_node in broadcasts if " AS slices#" not in plan_node]

    monkeypatch.setattr("tallyfield.llm.simhash.checkpoint", record_broadcasts)
    monkeypatch.setattr("tallyfield.operators.components.checkpoint", record_broadcasts)
    return get_unexpected_broadcasts


def test_simhash_groups_does_not_broadcast_labels(spark, broadcasts_behind, tmp_path):
    near_duplicates = [
        document(number, f"{generate_text(number % 3, 400)} ending{number}")
        for number in range(30)
    ]
    rows = [
        *near_duplicates,
        *(document(number, generate_text(9)) for number in range(30, 45)),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    groups = queries.simhash_groups(spark, str(tmp_path))
    assert broadcasts_behind(groups) == []
    assert_same_rows(groups, reference_groups(rows))


def test_connected_components_resolves_chain_without_broadcasting_nodes(
    spark, broadcasts_behind
):
    interleaved_rows = [
        (node, [node + 1]) for start in range(4) for node in range(start, 40, 4)
    ]
    edges = spark.sparkContext.parallelize(interleaved_rows, 4).toDF(
        "node long, neighbours array<long>"
    )
    components = connected_components(edges)
    assert broadcasts_behind(components) == []
    assert_same_rows(components, [(node, 0) for node in range(1, 41)])
