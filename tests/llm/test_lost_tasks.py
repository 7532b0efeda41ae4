"""Tests for corpus operators whose tasks fail midway and are retried, simulating executor loss."""

import pytest

from tallyfield.llm.line_dedup import drop_common_lines
from tallyfield.llm.sharding import assign_shards
from tallyfield.llm.simhash import near_duplicate_groups
from tallyfield.llm.warc import read_warc, write_warc
from tests.comparing import assert_same_rows
from tests.llm.corpus import document, make_documents_df, generate_text
from tests.test_lost_tasks import fail_first_task_attempt


@pytest.fixture
def documents(spark):
    return make_documents_df(
        spark, [document(n, generate_text(n % 20)) for n in range(90)]
    )


def into_five_shards(documents):
    return assign_shards(documents, 5)


@pytest.mark.parametrize(
    "job",
    [drop_common_lines, near_duplicate_groups, into_five_shards],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_retries(documents, job):
    assert_same_rows(job(fail_first_task_attempt(documents)), job(documents))


def test_partially_written_warc_files_are_never_read(
    spark, documents, tmp_path, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    column_mapping = {"page_id": "doc_id", "url": "source", "payload": "text"}
    write_warc(
        fail_first_task_attempt(documents),
        str(tmp_path),
        min_revisit_bytes=None,
        **column_mapping
    )
    records = read_warc(spark, str(tmp_path))
    assert_same_rows(
        records.select(records.fields["page-id"].cast("long")),
        documents.select("doc_id"),
    )
