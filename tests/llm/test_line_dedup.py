from tallyfield.llm.line_dedup import drop_common_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    document,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our letter"


def test_keeps_common_lines_only_in_document_with_max_id(spark):
    short_line = "😀" * 19
    accented_line = "Étoile of twenty long"
    documents = make_documents_df(
        spark,
        [
            document(
                1,
                f"first\n \t{FOOTER.upper()}\r\n\n{short_line}\n{FOOTER}\n{accented_line}\n",
            ),
            document(2, FOOTER),
            document(3, f"{FOOTER}\n{short_line}\n{FOOTER.lower()}\n{accented_line}"),
            document(None, f"{short_line}\n{FOOTER}\n{accented_line.lower()}"),
        ],
    )
    result = drop_common_lines(documents).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    expected = [
        (1, f"first\n\n{short_line}\n{accented_line}\n", 7, 2),
        (2, "", 1, 1),
        (3, f"{FOOTER}\n{short_line}\n{FOOTER.lower()}\n{accented_line}", 4, 0),
        (None, f"{short_line}\n{accented_line.lower()}", 3, 1),
    ]
    assert_same_rows(result, expected)
    assert "Python" not in get_physical_plan(result)
    drop_all_result = drop_common_lines(documents, keep_one=False).select(
        "doc_id", "n_dropped"
    )
    assert_same_rows(drop_all_result, [(1, 2), (2, 1), (3, 2), (None, 1)])


def test_rows_with_same_id_count_once_and_are_each_rewritten(spark):
    rows = [
        document(1, FOOTER),
        document(1, FOOTER),
        document(1, f"other\n{FOOTER}"),
        document(2, FOOTER),
    ]
    assert (
        drop_common_lines(make_documents_df(spark, rows))
        .filter("n_dropped > 0")
        .isEmpty()
    )
    result = drop_common_lines(
        make_documents_df(spark, [*rows, document(3, FOOTER)])
    ).select("doc_id", "text")
    assert_same_rows(result, [(1, ""), (1, ""), (1, "other"), (2, ""), (3, FOOTER)])


def test_preserves_line_order_in_long_document(spark):
    unique_lines = [f"line {n}" for n in range(100_000)]
    rows = [
        document(1, f"\n{FOOTER}\n".join(unique_lines)),
        document(2, FOOTER),
        document(3, FOOTER),
    ]
    assert drop_common_lines(make_documents_df(spark, rows)).filter(
        "doc_id = 1"
    ).select("text").first().text == "\n".join(unique_lines)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result = drop_common_lines(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents()))
    )
    expected = [
        (row[0], row[1] or "", (row[1] or "").count("\n") + 1, 0)
        for row in make_edge_case_documents()
    ]
    assert_same_rows(result.select("doc_id", "text", "n_lines", "n_dropped"), expected)
    assert_extra_columns_preserved(result, {"n_lines"})
