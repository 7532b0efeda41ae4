"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "row identity plan Emitted copy rate target size who gone lines counts n_lines n_words kept group fences verdict "
    "number position place shard slot salt slices fingerprint text_hash score token_ids round_trip a.b c`d"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, num_words: int = 120, per_line: int = 30) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, unusual whitespace, duplicate rows and IDs."""
    return [
        document(1, None),
        document(2, ""),
        document(3, " \t\r\n\x0b\x0c\n"),
        document(4, "one"),
        document(5, "Two WORDS", None, None),
        document(6, "ÉCOLE İstanbul ΟΔΟΣ no\xa0break\x1cfile line\x85next 😀 \0 end\n"),
        document(7, generate_text(7, 70_000, 20), "de", "books"),
        document(8, "x" * 200_000),
        document(9, generate_text(9)),
        document(9, generate_text(9)),
        document(9, generate_text(10)),
        document(-(2**63), generate_text(11), "fr", None),
        document(None, generate_text(12)),
        document(None, generate_text(9)),
        (None, None, None, None, None),
    ]


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            create_map(lit("extra"), lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def assert_extra_columns_preserved(
    result: DataFrame, overwritten: set[str] = frozenset()
) -> None:
    """Assert that column names are unique and conflicting columns not in `overwritten` retain their values."""
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    row = result.first()
    assert all(
        row[name] == {"extra": name}
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
