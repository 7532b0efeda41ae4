"""Input tables for the tests. All respondents, remarks and malformed lines are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfield.schema import ENTITIES, ENTITY_ANSWERS, STAGED_ANSWERS, TABLE_SCHEMAS

# Codes on both sides of every boundary used by a rule or report.
_DAY_CODES = [1, 2, 3, 4, 5, 6, 7, 8, 13, 14, 30, 31, 77, 88, 88, 88, 99, 0, -1, None]
_CATEGORY_CODES = [1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 0, None]
_YES_NO_CODES = [1, 1, 1, 2, 2, 2, 7, 9, 0, None]
_CODES_BY_QUESTION = {
    "age": [7, 9, 17, 18, 30, 45, 64, 99, 130, None],
    "sex": [1, 1, 1, 2, 2, 2, 3, None],
    "children": [1, 2, 20, 21, 76, 88, 88, 99, 100, 0, -1, None],
    "income2": [1, 2, 4, 5, 7, 8, 9, 77, 99, None],
    "weight2": [
        -5,
        0,
        49,
        50,
        150,
        180,
        220,
        700,
        701,
        7777,
        8999,
        9000,
        9001,
        9085,
        9998,
        9999,
        10000,
        None,
    ],
    "height3": [
        67,
        199,
        200,
        300,
        505,
        510,
        599,
        602,
        711,
        712,
        7777,
        9000,
        9127,
        9170,
        9998,
        9999,
        None,
    ],
    "physhlth": _DAY_CODES,
    "menthlth": _DAY_CODES,
    "poorhlth": _DAY_CODES,
    "smoke100": _YES_NO_CODES,
    "hlthpln1": _YES_NO_CODES,
}
_REMARKS = [None] * 8 + [
    'said "no", twice',
    " back\\slash ",
    "naïve 電話 📞",
    ",",
    '"',
    "7.0",
    "seqno?",
]
_REMARKS.append('a,"b" ' * 4000)
_NUMERIC_EDGE_CASES = ("n/a", " 1.0", "1,5", "1.", "1e3", "+1", "1" * 16, "-0.5", "٣")
_EXPORT_COLUMN_VALUES = {
    "highchol": _YES_NO_CODES,
    "cancer": [*_YES_NO_CODES, 1.5],
    "drinkday": [1, 20, 88, "some", "some", "many", "many", None],
    "form.rev": ["007", "a, b", "c", "c"],
}
_YEARS = [2011, 2011, 2012, 2012, 2013, 2014, 2015]
_MONDAY = datetime(2012, 1, 2, tzinfo=timezone.utc)


def make_arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or positional rows, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame using the named input table's schema or a DDL schema string."""
    schema = TABLE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(
    data_dir: Path, name: str, rows: Iterable[dict | Sequence], part: str = "all"
) -> None:
    """Write rows to a Parquet part file in an input table's directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[name], rows), table_dir / f"{part}.parquet"
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def write_file(data_dir: Path, name: str, *lines: str, line_end: str = "\n") -> None:
    path = Path(data_dir, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def format_csv_line(fields: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_edge_case_interviews(
    rng: random.Random, count: int, states: Sequence[int] = (48, 48, 25, 25, 1, 6)
) -> list[dict]:
    """Generate interviews with exact and conflicting duplicates and one hot respondent key (about 20% of rows)."""
    rows = []
    for _ in range(count):
        state, seqno = (
            (48, 1)
            if rng.random() < 0.2
            else (rng.choice(states), rng.randint(1, count // 5))
        )
        row = {
            question: rng.choice(_CODES_BY_QUESTION.get(question, _CATEGORY_CODES))
            for question in STAGED_ANSWERS
        }
        sampling_unit = rng.choice([seqno] * 12 + [rng.randint(1, count // 4)])
        row |= {
            "seqno": 201100000000 + seqno,
            "_state": state,
            "_psu": rng.choice([201100000000 + sampling_unit] * 9 + [None]),
        }
        row |= {
            "survey_year": rng.choice([2011, 2013] if state == 6 else _YEARS),
            "remark": rng.choice(_REMARKS),
        }
        rows += [row] * rng.choice([1] * 8 + [2, 14])
        if rng.random() < 0.1:
            rows.append(
                {
                    name: 0 if value is None and name in ENTITY_ANSWERS else value
                    for name, value in row.items()
                }
            )
    rng.shuffle(rows)
    return rows


def _with_fractional_weights(rows: list[dict]) -> list[dict]:
    return [
        row
        | {
            "weight2": {150: 150.5, 49: 49.5, -5: -4.5}.get(
                row["weight2"], row["weight2"]
            )
        }
        for row in rows
    ]


def _make_csv_lines(rng: random.Random, extra_columns: dict[str, list]) -> list[tuple]:
    lines = []
    for year, file_name in [
        (2011, "a.csv"),
        (2011, "b +%20é.csv"),
        (2012, "a.csv"),
        (2013, "a.csv"),
        (2015, "_a.csv"),
    ]:
        missing_columns = (
            {"employ", "nattmpts"}
            if year >= 2013
            else {"employ1", "flushot6", "remark", "extra"}
        )
        columns = [
            c
            for c in ("seqno", "_state", "_psu", "remark", "extra", *STAGED_ANSWERS)
            if c not in missing_columns
        ]
        columns += list(extra_columns)[year % 2 :]
        rng.shuffle(columns)
        header = format_csv_line(
            [rng.choice([column, column.upper()]) for column in columns],
            rng.choice([0, 1]),
        )
        rows = _with_fractional_weights(make_edge_case_interviews(rng, 40))
        rows = [
            row
            | {column: rng.choice(values) for column, values in extra_columns.items()}
            for row in rows
        ]
        rows += [rows[0] | {"genhlth": value} for value in _NUMERIC_EDGE_CASES]
        rows += [
            rows[1] | override
            for override in (
                {"seqno": None},
                {"_state": None},
                {"_state": 24.5},
                {"extra": "x"},
            )
        ]
        raw_lines = [
            format_csv_line(
                [row.get(column) for column in columns], rng.choice([0, 0, 1])
            )
            for row in rows
        ]
        raw_lines += ["", "", " ", header, header, header.swapcase()]
        raw_lines += [
            raw_lines[0] + ",1",
            "1,2",
            raw_lines[1] + '"',
            '"' + raw_lines[2],
        ]
        rng.shuffle(raw_lines)
        lines += [
            (file_name, year, 5 + 2 * i, text)
            for i, text in enumerate([header, *raw_lines])
        ]
    lines.append(("header_only.csv", 2014, 1, "SEQNO,_STATE,NOTE"))
    rng.shuffle(lines)
    return lines


def _feed(rng: random.Random) -> list[dict]:
    event_times = [
        None,
        _MONDAY,
        _MONDAY - timedelta(microseconds=1),
        _MONDAY + timedelta(days=28),
    ]
    event_times.append(_MONDAY.replace(year=1969))
    messages = [
        row
        | {
            "message_id": 7 * i,
            "recorded_at": rng.choice(event_times),
            "received_at": _MONDAY,
        }
        for i, row in enumerate(
            _with_fractional_weights(make_edge_case_interviews(rng, 150, (48, 25, 9)))
        )
    ]
    messages += rng.choices(messages, k=40) + [messages[0]] * 100
    rng.shuffle(messages)
    return messages


def _make_codebook() -> list[tuple]:
    entries = [
        ("genhlth", code, code, "answer", f"Level {code}") for code in range(1, 6)
    ]
    entries += [
        ("genhlth", 7, 7, "unknown", "Unsure"),
        ("genhlth", 9, 9, "refused", "Declined"),
    ]
    for question in ("physhlth", "menthlth", "drinkday"):
        entries += [
            (question, 1, 13, "answer", "Few, ≤ 13"),
            (question, 14, 30, "answer", "Many"),
        ]
        entries.append((question, 88, 88, "none", "blank"))
    entries += [
        ("weight2", 50, 150, "answer", "Light"),
        ("weight2", 151, 9998, "answer", "Heavy"),
    ]
    entries += [
        ("sex", 1, 1, "answer", "Man"),
        ("sex", 2, 2, "answer", "Woman"),
        ("AGE", 1, 2, "answer", "Other case"),
    ]
    return [(100 - i, *entry) for i, entry in enumerate(entries[:3])] + [
        (200 + i, *entry) for i, entry in enumerate(entries[3:])
    ]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write small versions of all input tables with nulls, boundary codes, duplicates, orphans and malformed lines."""
    rng = random.Random(11)
    sparse_interview = {"seqno": 999999999999999, "_state": 72, "survey_year": 2016}
    write_table(
        data_dir,
        "interviews",
        [
            *_with_fractional_weights(make_edge_case_interviews(rng, 500)),
            sparse_interview,
        ],
    )
    for i, entity in enumerate(ENTITIES):
        unmatched_row = {"seqno": 1, "_state": 70 + i}
        one_to_one_row = {"seqno": 1, "_state": 9, **dict.fromkeys(entity.answers, 2)}
        write_table(
            data_dir,
            entity.name,
            [*make_edge_case_interviews(rng, 200), unmatched_row, one_to_one_row],
        )
    write_table(data_dir, "survey_csv_lines", _make_csv_lines(rng, {}))
    write_table(data_dir, "interview_feed", _feed(rng))
    write_table(data_dir, "codebook", _make_codebook())
    export_lines = _make_csv_lines(rng, _EXPORT_COLUMN_VALUES)
    write_table(
        data_dir,
        "wide_csv_lines",
        [("_" * (line[1] == 2012) + line[0], *line[1:]) for line in export_lines],
    )
