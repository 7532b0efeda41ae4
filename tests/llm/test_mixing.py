from collections import Counter

import pytest

from tallyfield.llm.mixing import (
    mix_sources,
    compute_source_sizes,
    allocate_token_budget,
    assign_weights_by_name,
    assign_weights_round_robin,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    document,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)


def collect_source_targets(
    spark, sources: list[tuple], budget_ratio: float, max_repeats: float
) -> dict:
    weighted_sources = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    return {
        row.source: row.target
        for row in allocate_token_budget(
            weighted_sources, budget_ratio, max_repeats
        ).collect()
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # With a budget of 1,695 tokens, source a hits its cap immediately; b only does after receiving a's excess.
    sources = [
        ("a", 10, 5.0),
        ("b", 220, 2.0),
        ("c", 900, 1.0),
        ("empty", 0, 5.0),
        ("unwanted", 0, 0.0),
    ]
    expected = {"a": 20, "b": 440, "c": 1235, "empty": 0, "unwanted": 0}
    assert collect_source_targets(spark, sources, 1.5, 2) == pytest.approx(expected)


def test_budget_exceeding_all_caps_is_left_unallocated(spark):
    assert collect_source_targets(
        spark, [("a", 10, 1.0), ("b", 30, 2.0), ("c", 5, None)], 9, 2
    ) == {"a": 20, "b": 60, "c": 0}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["src10", None, "😀", "src2", "Z", "～", ""]
    sizes = compute_source_sizes(
        make_documents_df(
            spark, [document(1, "word", source=source) for source in sources]
        )
    )
    weights = {
        row.source: row.weight
        for row in assign_weights_round_robin(sizes, (5, 2, 1)).collect()
    }
    assert weights == {"": 5, "Z": 2, "src10": 1, "src2": 5, "～": 2, "😀": 1, None: 5}


def test_sampling_matches_rate_and_is_deterministic(spark):
    documents = make_documents_df(
        spark, [document(n, f"word {n}", source="ab"[n % 2]) for n in range(4000)]
    )
    targets = allocate_token_budget(
        assign_weights_by_name(compute_source_sizes(documents), {"a": 9, "b": 1}), 1.25
    )
    mixed = mix_sources(documents, targets).select("doc_id", "copy").collect()
    copy_counts = Counter(row.doc_id for row in mixed)
    for source_index, rate in enumerate([2.25, 0.25]):
        counts = [copy_counts[n] for n in range(source_index, 4000, 2)]
        assert set(counts) == {int(rate), int(rate) + 1} and sum(
            counts
        ) / 2000 == pytest.approx(rate, abs=0.04)
    assert_same_rows(
        mix_sources(documents.repartition(7), targets).select("doc_id", "copy"), mixed
    )
    assert set(
        mix_sources(documents, targets, seed=1).select("doc_id", "copy").collect()
    ) != set(mixed)


def test_handles_edge_case_rows_and_conflicting_columns(spark, setting):
    setting("spark.tallyfield.broadcastRowLimit", 0)
    rows = make_edge_case_documents()
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    sizes = compute_source_sizes(documents)
    assert dict(sizes.collect()) == {
        source: sum(len(split_words(row[1])) for row in rows if row[3] == source)
        for source in ("web", "books", None)
    }
    mixed = mix_sources(
        documents, allocate_token_budget(assign_weights_round_robin(sizes, [1]), 9, 2)
    )
    assert_same_rows(
        mixed.select("doc_id", "text", "copy"),
        [(*row[:2], copy) for row in rows for copy in (1, 2)],
    )
    assert_extra_columns_preserved(mixed, {"copy", "rate", "target"})


def test_source_without_target_is_not_sampled(spark):
    documents = make_documents_df(
        spark, [document(1, "a b", source="known"), document(2, "c", source="new")]
    )
    sizes = compute_source_sizes(documents.filter("source = 'known'"), tokens="n_chars")
    mixed = mix_sources(
        documents,
        allocate_token_budget(assign_weights_by_name(sizes, {}, 1.0)),
        keep_unused=True,
    )
    assert_same_rows(
        mixed.select("doc_id", "source_size", "copy"), [(1, 3, 1), (2, None, None)]
    )
