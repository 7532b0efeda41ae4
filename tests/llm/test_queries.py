import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyfield.llm import queries, sql
from tests.comparing import assert_same_rows
from tests.llm.corpus import split_words
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import reference_groups

TABLES = ["documents", "pages", "embeddings", "labels"]
QUERIES = [
    queries.source_mix,
    queries.simhash_groups,
    queries.warc_round_trip,
    queries.common_lines,
    queries.quality_verdicts,
    queries.bpe_round_trip,
    queries.shard_places,
    queries.license_findings,
    queries.nearest_vectors,
    queries.toxicity_scores,
]


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return dict(
        zip(
            *pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def results(spark, small_dir) -> dict:
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, small_dir).toArrow(), QUERIES),
            )
        )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.warc_round_trip, sql.WARC_RECORDS_SQL),
        (queries.common_lines, sql.LINE_DEDUP_SQL),
        (queries.nearest_vectors, sql.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["records", "lines", "vectors"],
)
def test_results_match_reference_sql(results, small_dir, query, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(statement))
    assert (results[query].schema.names, results[query].schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(results[query], expected)


def test_source_mix_allocates_150_percent_of_total_word_count(results, texts):
    rows = results[queries.source_mix].to_pylist()
    assert {row["doc_id"]: row["size"] for row in rows} == {
        n: len(split_words(text)) for n, text in texts.items()
    }
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    budget = 1.5 * sum(row["size"] for row in rows)
    assert sum(
        row["target"] * row["size"] / row["source_size"] for row in rows
    ) == pytest.approx(budget)
    assert sum(row["taken"] for row in rows) == pytest.approx(budget, rel=0.1)


def test_simhash_groups_and_quality_counts_match_reference_implementations(
    results, texts
):
    assert_same_rows(
        results[queries.simhash_groups], reference_groups(list(texts.items()))
    )
    counts = [(n, *reference_counts(text)) for n, text in texts.items()]
    assert_same_rows(results[queries.quality_verdicts].select(range(6)), counts)


def test_token_counts_match_tokenizers_library(results, texts):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    counts = [
        (n, len(reference.encode(text, add_special_tokens=False)))
        for n, text in texts.items()
    ]
    assert_same_rows(
        results[queries.bpe_round_trip].select(["doc_id", "n_tokens"]), counts
    )


def test_each_document_gets_unique_shard_slot(results, texts):
    assignments = results[queries.shard_places]
    expected_metadata = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert_same_rows(assignments.select(range(3)), expected_metadata)
    assert_same_rows(
        assignments.select(["shard", "slot"]),
        [(n % 16, n // 16) for n in range(len(texts))],
    )


def test_detects_license_notices_without_false_positives(results, texts):
    expected_ids = {
        n for n, text in texts.items() if "License" in text or "rights reserved" in text
    }
    detected_ids = {
        row["doc_id"]
        for row in results[queries.license_findings].to_pylist()
        if row["licenses"]
    }
    assert detected_ids and detected_ids == expected_ids


def test_toxicity_precision_and_recall_on_held_out_documents(spark, small_dir):
    data_dir = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labelled = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in labelled.filter("held_out").collect()
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )


def test_empty_input_returns_empty_results_with_same_column_types(
    spark, results, small_dir, tmp_path
):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    with ThreadPoolExecutor(5) as pool:
        for query, empty_result in zip(
            QUERIES,
            pool.map(lambda query: query(spark, str(tmp_path)).toArrow(), QUERIES),
        ):
            assert (
                len(empty_result) == 0
                and empty_result.schema.types == results[query].schema.types
            )
