"""Anomaly scoring for interviews whose answers are individually valid but inconsistent, such as a pregnant man.

Two answers conflict if they co-occur far less often than expected under independence. An interview's
``implausibility`` is the sum of log(expected count / observed count) over its conflicting pairs.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, when

from tallyfield.functions.factors import (
    BIN_EDGES,
    Factor,
    build_factor,
    observed_levels,
    categorical_factor,
)
from tallyfield.operators.codebook import REAL_KINDS, Codebook
from tallyfield.operators.crosstabs import (
    MISSING,
    LevelSpace,
    compute_level_crosstab,
    iter_table_chunks,
    levels_column,
)
from tallyfield.operators.lookups import salted_lookup_join
from tallyfield.operators.repeats import select_distinct_rows
from tallyfield.operators.shaping import round_to_integers
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.operators.summaries import histogram
from tallyfield.shared import checkpoint

# Minimum ratio of expected to observed counts for a pair of answers to be a conflict.
CONFLICT_RATIO = 4.0
# Additive smoothing for both counts, so that a pair of rare answers is not flagged by chance.
_SMOOTHING_ROWS = 3.0
# These columns describe how the interview was conducted rather than the respondent.
FIELDWORK_COLUMNS = ("_psu", "fmonth", "imonth", "nattmpts")
_ID_COLUMNS = ["seqno", "_state", "survey_year"]
_SCORES_SCHEMA = (
    "seqno long, _state long, survey_year long, implausibility double, clashes long, "
    "answer_a string, answer_b string, expected_rows double, observed_rows long"
)


def _level_names(question: str, codes: list[float]) -> list[str]:
    labels = [f"{code:.15g}" for code in codes]
    if edges := BIN_EDGES.get(question):
        inner_labels = [
            f"{start}-{end - 1}" if end - start > 1 else start
            for start, end in pairwise(edges)
        ]
        labels = [f"under {edges[0]}", *inner_labels, f"{edges[-1]} or more"]
    return [f"{question} {label}" for label in labels]


def _valid_answer_factor(question: str, kind: Column, codes: list[float]) -> Factor:
    """Build a factor with one level per code, or per bin for wide ranges. Unknown and refused answers map to null."""
    factor = (
        build_factor(question)
        if question in BIN_EDGES
        else categorical_factor(col(question), codes)
    )
    return Factor(when(kind.isin(*REAL_KINDS), factor.level), factor.size)


class _ConflictModel:
    """Holds the log ratio of expected to observed counts for each pair of levels, or 0 for non-conflicting pairs."""

    def __init__(
        self, space: LevelSpace, names: list[str], observed: np.ndarray, rows: int
    ):
        self.space = space
        self.names = pa.array(names, pa.string())
        self.observed = observed.astype(np.int64)
        self.expected = np.outer(observed.diagonal(), observed.diagonal()) / max(
            rows, 1
        )
        ratio = (self.expected + _SMOOTHING_ROWS) / (observed + _SMOOTHING_ROWS)
        self.surprise = np.where(ratio >= CONFLICT_RATIO, np.log(ratio), 0.0)

    def score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_table_chunks(batches):
            total_score = np.zeros(len(chunk))
            max_score = np.zeros(len(chunk))
            conflict_count = np.zeros(len(chunk), np.int64)
            worst_pair = np.zeros(len(chunk), np.int64)
            for rows, pair_indices in self._clashing_pairs(self.space.levels(chunk)):
                pair_score = self.surprise.take(pair_indices)
                worst_pair[rows] = np.where(
                    pair_score > max_score[rows], pair_indices, worst_pair[rows]
                )
                max_score[rows] = np.maximum(max_score[rows], pair_score)
                total_score[rows] += pair_score
                conflict_count[rows] += 1
            id_columns = {name: chunk[name].combine_chunks() for name in _ID_COLUMNS}
            reasons = self._reasons(worst_pair, none=conflict_count == 0)
            yield pa.record_batch(
                {
                    **id_columns,
                    "implausibility": total_score,
                    "clashes": conflict_count,
                    **reasons,
                }
            )

    def _clashing_pairs(
        self, levels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each question pair, yield the conflicting row indices and their flat indices into ``surprise``."""
        for (answers_a, span_a), (answers_b, span_b) in combinations(
            zip(levels, self.space.spans), 2
        ):
            is_conflict = self.surprise[span_a, span_b] > 0
            if is_conflict.any():
                rows = np.flatnonzero(
                    is_conflict[answers_a, answers_b]
                    & (answers_a != MISSING)
                    & (answers_b != MISSING)
                )
                level_indices = (
                    answers_a[rows] + span_a.start,
                    answers_b[rows] + span_b.start,
                )
                yield rows, np.ravel_multi_index(level_indices, self.surprise.shape)

    def _reasons(
        self, pair_indices: np.ndarray, none: np.ndarray
    ) -> dict[str, pa.Array]:
        levels_a, levels_b = np.divmod(pair_indices, max(self.space.size, 1))
        return {
            "answer_a": self.names.take(pa.array(levels_a, mask=none)),
            "answer_b": self.names.take(pa.array(levels_b, mask=none)),
            "expected_rows": pa.array(self.expected.ravel()).take(
                pa.array(pair_indices, mask=none)
            ),
            "observed_rows": pa.array(self.observed.ravel()).take(
                pa.array(pair_indices, mask=none)
            ),
        }


def _collect_observed_codes(
    interviews: DataFrame, codebook: Codebook, questions: Sequence[str]
) -> dict[str, list[float]]:
    """Collect the substantive answer codes observed for each question. Binned questions get an empty list."""
    answer_counts = codebook.count_answers(
        interviews.select(*(set(questions) - BIN_EDGES.keys())), []
    )
    observed_codes = observed_levels(
        answer_counts.filter(col("entry.code_kind").isin(*REAL_KINDS)).select(
            "question", "code"
        )
    )
    return {
        question: [row.code for row in observed_codes if row.question == question]
        for question in questions
    }


def score_interviews(
    interviews: DataFrame, codebook: Codebook, questions: Sequence[str] | None = None
) -> DataFrame:
    """Score each distinct interview that passes codebook validation, reporting its worst conflict with its counts.

    ``questions`` defaults to all codebook questions except ``FIELDWORK_COLUMNS``.
    """
    if questions is None:
        questions = [
            name
            for name in codebook.questions_in(interviews)
            if name not in (*_ID_COLUMNS, *FIELDWORK_COLUMNS)
        ]
    codes = _collect_observed_codes(interviews, codebook, questions)
    labelled_df, kinds = codebook.kinds(codebook.screen(interviews).valid, questions)
    factors = {
        question: _valid_answer_factor(question, kinds[question], codes[question])
        for question in questions
    }
    encoded_df = checkpoint(
        round_to_integers(
            select_distinct_rows(
                labelled_df, *_ID_COLUMNS, levels_column(factors.values())
            )
        )
    )

    space = LevelSpace(factors)
    names = [
        name
        for question in questions
        for name in _level_names(question, codes[question])
    ]
    model = _ConflictModel(
        space, names, compute_level_crosstab(encoded_df, space), encoded_df.count()
    )
    return encoded_df.mapInArrow(lambda batches: model.score(batches), _SCORES_SCHEMA)


def rank_by_implausibility(scores: DataFrame) -> DataFrame:
    """Rank all scored interviews by descending implausibility. Only equal scores share a rank.

    Distinct scores are ranked within narrow bands, so the single-partition window only has to sum the band totals.
    """
    scores = checkpoint(scores)
    counts = checkpoint(
        histogram(scores, [], "implausibility").withColumn(
            "band", floor("implausibility", 2)
        )
    )
    band_offset = F.sum("rows").over(Window.orderBy(desc("band"))) - col("rows")
    bands = (
        counts.groupBy("band")
        .agg(F.sum("rows").alias("rows"))
        .select("band", band_offset.alias("ahead"))
    )
    offset_in_band = F.sum("rows").over(
        Window.partitionBy("band").orderBy(desc("implausibility"))
    ) - col("rows")
    ranks = counts.join(broadcast_if_small(bands), "band").withColumn(
        "rank", col("ahead") + offset_in_band + 1
    )
    ranked_df = salted_lookup_join(
        scores,
        checkpoint(ranks),
        ["implausibility"],
        "rows",
        scores.count(),
        col("seqno"),
    )
    return ranked_df.select("rank", *scores.columns).orderBy(
        "rank", "_state", "seqno", "survey_year"
    )
