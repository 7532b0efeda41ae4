"""Quality filters with adaptive thresholds per language and source.

``measure`` computes text counts, ``learn_thresholds`` fits outlier bounds per group, and ``apply_thresholds`` checks
each document against them. The bounds are Tukey fences, several interquartile ranges (IQRs) beyond the quartiles.
Unlike a percentile cutoff, they reject nothing in a clean group, and they are robust to low-quality documents as long
as those make up less than a quarter of the group.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import count
from math import log
from string import ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    percentile,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tallyfield.functions.names import quoted
from tallyfield.llm.columns import (
    WHITESPACE,
    apply_in_chunks,
    text_or_empty,
    flatten_struct,
)
from tallyfield.operators.lookups import unique_column_name
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.shared import checkpoint

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_worded_lines",
    "n_capitals",
)
GROUP_COLUMNS = ("lang", "source")
SYMBOLS = b"#*$%&|<>"
_NGRAM_SIZE = 3
_WHITESPACE_AND_CONTINUATION_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))


class Signal(NamedTuple):
    """A ratio of two counts that indicates poor quality when high or, if ``two_sided``, also when low.

    ``least_spread`` is a floor on the IQR, so that a uniform group still tolerates small deviations.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols_per_word", "n_symbols", "n_words", 0.02),
    Signal("capital_share", "n_capitals", "word_chars", 0.05),
    Signal("repeated_line_share", "n_dup_lines", "n_worded_lines", 0.125),
    Signal("repeated_word_share", "n_repeat_words", "n_words", 0.1),
)


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    n_words = len(words)
    if n_words <= _NGRAM_SIZE:
        return 0
    word_ids = ngram_ids = np.fromiter(
        map({}.setdefault, words, count()), np.int64, n_words
    )
    for offset in range(1, _NGRAM_SIZE):
        _, ngram_ids, counts = np.unique(
            ngram_ids[:-1] * n_words + word_ids[offset:],
            return_inverse=True,
            return_counts=True,
        )
    return np.count_nonzero(np.convolve(counts[ngram_ids] > 1, np.ones(_NGRAM_SIZE)))


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_ngram_words(words),
        len(lines),
        len(text) - len(text.translate(None, ascii_uppercase.encode())),
    )


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over each full text. All are 0 for null or empty text.

    In order, they count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, words
    in repeated trigrams, non-blank lines, and uppercase letters A-Z.
    """

    def measure_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            yield pa.array(
                map(_compute_text_counts, chunk.to_pylist()),
                pa.struct([(name, pa.int64()) for name in COUNT_COLUMNS]),
            )

    counts_col = unique_column_name("counts", documents)
    counts = apply_in_chunks(
        measure_chunks,
        text_or_empty(text).cast("binary"),
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    return flatten_struct(documents.withColumn(counts_col, counts), counts_col)


def fails_base_rules(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Return whether a measured text is too short or too repetitive, regardless of its group's thresholds."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


def _group_path(groups: Sequence[str]) -> Column:
    return array(*(quoted(column).cast("string") for column in groups)).cast(
        "array<string>"
    )


def _build_sketches(
    measured: DataFrame,
    groups: Sequence[str],
    signals: Sequence[Signal],
    relative_error: float,
) -> DataFrame:
    """Build a DDSketch (Masson, Rim and Lee, 2019) per ``group`` and ``signal``: a ``count`` per geometric bucket."""
    gamma = (1 + relative_error) / (1 - relative_error)
    value = col("value")
    bucket = when(
        value > 0, (1 - relative_error) * gamma ** ceil(F.log(value) / log(gamma))
    ).otherwise(0.0)
    values = posexplode(array(*(signal.value() for signal in signals))).alias(
        "signal", "value"
    )
    observations = measured.select(_group_path(groups).alias("group"), values)
    return observations.groupBy("group", "signal", bucket.alias("bucket")).count()


def _estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches and return ``rows`` and the ``lower`` and ``upper`` quartiles at every grouping level."""
    prefixes = transform(
        sequence(lit(0), size("group")), lambda depth: F.slice("group", 1, depth)
    )
    merged = sketches.withColumn("group", explode(prefixes)).groupBy("group", "signal")
    quartiles = percentile("bucket", [0.25, 0.75], col("count"))
    return merged.agg(
        F.sum("count").alias("rows"),
        quartiles[0].alias("lower"),
        quartiles[1].alias("upper"),
    )


def _iqr_bounds(index: int, signal: Signal, multiplier: float) -> Column:
    q1, q3 = (
        F.max(when(col("signal") == index, col(quartile)))
        for quartile in ("lower", "upper")
    )
    margin = multiplier * greatest(q3 - q1, lit(signal.least_spread))
    low = q1 - margin if signal.two_sided else lit(float("-inf"))
    return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)


def learn_thresholds(
    measured: DataFrame,
    *,
    groups: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
    base_failed: Column | None = None,
    fence_width: float = 4.0,
    min_group_rows: int = 50,
    relative_error: float = 0.005,
) -> DataFrame:
    """Return one row per ``group`` (an array of nullable key values) with each signal's bounds in ``fences``.

    Quartiles are estimated within ``relative_error`` from sketches of all rows that pass the base rules. Sketches merge
    by summing bucket counts, so a large group is spread across tasks and the result is independent of partitioning. A
    group with fewer than ``min_group_rows`` passing rows falls back to the bounds of its language, then of the whole
    corpus; if that is also too small, its ``fences`` are null.
    """
    eligible = measured.filter(
        ~(fails_base_rules() if base_failed is None else base_failed)
    )
    quartiles = _estimate_quartiles(
        _build_sketches(eligible, groups, signals, relative_error)
    ).groupBy("group")
    bounds = struct(
        *(
            _iqr_bounds(index, signal, fence_width)
            for index, signal in enumerate(signals)
        )
    )
    group_bounds = checkpoint(
        quartiles.agg(when(F.max("rows") >= min_group_rows, bounds).alias("fences"))
    )

    def fill_from_parent(thresholds: DataFrame, depth: int) -> DataFrame:
        parent_bounds = group_bounds.filter(size("group") == depth).toDF(
            "wider", "wider_fences"
        )
        joined = thresholds.join(
            parent_bounds, F.slice("group", 1, depth) == col("wider"), "left"
        )
        return joined.select(
            "group", coalesce("fences", "wider_fences").alias("fences")
        )

    return reduce(
        fill_from_parent,
        reversed(range(len(groups))),
        group_bounds.filter(size("group") == len(groups)),
    )


def apply_thresholds(
    measured: DataFrame,
    thresholds: DataFrame,
    *,
    groups: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
    base_failed: Column | None = None,
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``outliers`` (the names of the signals outside their group's bounds).

    Bounds are inclusive, and a group without bounds is checked against the base rules only. Null and empty texts fail
    the base rules. Rows are evaluated independently, so ids are ignored and duplicates get the same result. Other
    columns pass through unless their names collide with an output column, and empty input produces empty output.
    """
    group_col, bounds_col, result_col = (
        unique_column_name(name, measured) for name in ("group", "fences", "verdict")
    )
    group_bounds = broadcast_if_small(thresholds.toDF(group_col, bounds_col))
    joined = measured.join(group_bounds, _group_path(groups) == col(group_col), "left")

    def flag_outlier(signal: Signal) -> Column:
        bounds = col(bounds_col)[signal.name]
        return when(~signal.value().between(bounds["low"], bounds["high"]), signal.name)

    failed = fails_base_rules() if base_failed is None else base_failed
    outliers = array_compact(array(*map(flag_outlier, signals)))
    passes_all = ~failed & (size(outliers) == 0)
    result = struct(
        failed.alias("base_failed"),
        passes_all.alias("kept"),
        outliers.alias("outliers"),
    )
    return flatten_struct(
        joined.withColumn(result_col, result).drop(group_col, bounds_col), result_col
    )


def filter_by_quality(
    documents: DataFrame, *, groups: Sequence[str] = GROUP_COLUMNS, text: str = "text"
) -> DataFrame:
    """Learn thresholds from ``documents`` and return the rows that pass, with all columns unchanged.

    The texts are read and measured twice to avoid shuffling them.
    """
    row_col = unique_column_name("row", documents)
    measured = measure(
        documents.select(struct("*").alias(row_col), *map(quoted, [*groups, text])),
        text,
    )
    evaluated = apply_thresholds(
        measured, learn_thresholds(measured, groups=groups), groups=groups
    )
    return evaluated.filter("kept").select(f"{row_col}.*")
