from collections import Counter

from tallyfield.llm.quality import (
    COUNT_COLUMNS,
    apply_thresholds,
    filter_by_quality,
    learn_thresholds,
    measure,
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


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed).replace(" ", "* ")


def test_counts_match_reference_implementation(spark):
    edge_case_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\nc\n \n \nc\nc\r\nC",
        "<#*$%&|> é",
    ]
    rows = [
        *make_edge_case_documents(),
        *(document(100 + n, text) for n, text in enumerate(edge_case_texts)),
    ]
    metrics_df = measure(with_conflicting_columns(make_documents_df(spark, rows)))
    assert_same_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS[:5]),
        [(row[0], *reference_counts(row[1])) for row in rows],
    )
    assert_extra_columns_preserved(
        apply_thresholds(metrics_df, learn_thresholds(metrics_df)), {"n_words", "kept"}
    )


def test_applies_outlier_thresholds_per_group(spark):
    baseline_rows = [document(n, generate_text(n), "en", "news") for n in range(300)]
    baseline_rows += [
        document(n, make_symbol_heavy_text(n), "en", None) for n in range(300, 360)
    ]
    baseline_rows += [
        document(n, make_symbol_heavy_text(n), None, "code") for n in range(360, 420)
    ]
    candidate_rows = [
        document(1000, make_symbol_heavy_text(0), "en", "news"),
        document(1001, generate_text(0).upper(), "en", "news"),
        document(1002, make_symbol_heavy_text(0), "en", "tiny source"),
        document(1003, make_symbol_heavy_text(0), None, "tiny source"),
        document(1004, generate_text(0).upper(), "tiny language", "news"),
        document(1005, generate_text(0, 49), "en", "news"),
        document(1006, generate_text(0, 50), "en", "news"),
        document(1007, make_symbol_heavy_text(0).upper(), "en", None),
    ]
    metrics_df = measure(make_documents_df(spark, baseline_rows + candidate_rows))
    rejected = (
        apply_thresholds(metrics_df, learn_thresholds(metrics_df))
        .filter("not kept")
        .collect()
    )
    assert {row.doc_id: (row.base_failed, row.outliers) for row in rejected} == {
        1000: (False, ["symbols_per_word"]),
        1001: (False, ["capital_share"]),
        1002: (False, ["symbols_per_word"]),
        1004: (False, ["capital_share"]),
        1005: (True, []),
        1007: (False, ["capital_share"]),
    }


def test_applies_only_base_rules_to_small_corpus(spark):
    half_repeated = " ".join(
        [generate_text(1, 25), generate_text(2, 50), generate_text(1, 25)]
    )
    over_half_repeated = " ".join(
        [generate_text(1, 25), generate_text(2, 49), generate_text(1, 25)]
    )
    rows = [
        *make_edge_case_documents(),
        document(20, half_repeated),
        document(21, over_half_repeated),
    ]
    filtered_df = filter_by_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(n,) for n in (7, 9, 9, 9, -(2**63), None, None, 20)],
    )
    assert_extra_columns_preserved(filtered_df)
