from collections import Counter

import pytest

import corpus_pipeline
from tallyfield.shared import stored
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "follow us for more stories"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        document(n, f"{generate_text(n)}\n{FOOTER}", source="ab"[n % 2])
        for n in range(100)
    ]
    rows += [
        document(100, "too short"),
        document(101, generate_text(101).upper()),
        document(102, generate_text(3, per_line=7)),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs = make_documents_df(spark, rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        stage_outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in stage_outputs.items()
    }

    assert (
        id_counts["quality_rules"]
        == id_counts["line_dedup"]
        == Counter([*range(100), 102])
    )
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if FOOTER in row.text
    ] == [99]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert id_counts["simhash_near_dedup"] == Counter(range(100))
    assert all(id_counts["mix_sources"][n] == 2 for n in range(0, 100, 2))
    assert id_counts["mix_sources"].total() == pytest.approx(150, abs=5)
    assert id_counts["bpe_encoding"] == id_counts["mix_sources"]
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        stage_outputs["bpe_encoding"]
    )


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    make_documents_df(
        spark, [document(n, generate_text(n)) for n in range(4)]
    ).write.parquet(str(tmp_path / "documents.parquet"))

    def resume_with_filters(first_filter: str, second_filter: str) -> list[int]:
        stages = [
            ("first", lambda _, docs, __: docs.filter(first_filter)),
            ("second", lambda _, docs, __: docs.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return [
            row.doc_id
            for row in corpus_pipeline.resume_pipeline(
                spark, str(tmp_path), str(tmp_path / "output")
            ).collect()
        ]

    failing_filter = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        resume_with_filters("doc_id > 1", failing_filter)
    assert (
        resume_with_filters(failing_filter, "doc_id < 3")
        == resume_with_filters(failing_filter, failing_filter)
        == [2]
    )


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, name, stage
):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    result, empty_result = (
        stored(stage(spark, df, ""), name)
        for df in (docs, stored(docs.limit(0), "empty"))
    )
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
    if name == "bpe_encoding":
        assert result.count() == len(make_edge_case_documents())
    else:
        assert result.dtypes == docs.dtypes
        assert_extra_columns_preserved(result)
