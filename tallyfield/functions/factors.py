"""Encode answers as factors: categorical model features with a small, fixed number of levels."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    when,
)

from tallyfield.functions import recodes
from tallyfield.functions.answers import (
    ANSWER_RANGES,
    UNHEALTHY_DAYS_THRESHOLD,
    smoking_status,
    valid,
)

SMOKING_LEVELS = ("current", "former", "never")

# Cardinality limit, since models store a table of all level pairs. Data above it is rejected; levels are never merged.
MOST_LEVELS = 2_000

# Inclusive lower bound of each bin after the first, for high-cardinality answers.
BIN_EDGES = {
    "age": (25, 35, 45, 55, 65, 75, 85),
    "children": (1, 2, 3),
    "physhlth": (1, UNHEALTHY_DAYS_THRESHOLD),
    "menthlth": (1, UNHEALTHY_DAYS_THRESHOLD),
    "poorhlth": (1, UNHEALTHY_DAYS_THRESHOLD),
    "weight2": (110, 135, 160, 185, 210, 250, 300),
    "height3": (60, 63, 66, 69, 72, 75),
}


class Factor(NamedTuple):
    """A categorical feature. ``level`` ranges from 0 to ``size`` - 1, and is null for missing or invalid answers."""

    level: Column
    size: int

    def or_other(self) -> "Factor":
        """Return a factor that maps nulls to an additional level."""
        return Factor(coalesce(self.level, lit(self.size)), self.size + 1)


def categorical_factor(value: Column, choices: Sequence) -> Factor:
    """Encode a value as its zero-based index in ``choices``."""
    if not choices:
        return Factor(lit(None).cast("int"), 0)
    position = array_position(lit(list(choices)), value).cast("int")
    return Factor(when(position > 0, position - 1), len(choices))


def observed_levels(values: DataFrame) -> list[Row]:
    """Collect the sorted distinct rows without nulls. Raises ValueError if there are more than ``MOST_LEVELS``."""
    levels = values.dropna().distinct().take(MOST_LEVELS + 1)
    if len(levels) > MOST_LEVELS:
        raise ValueError(
            f"There are more than {MOST_LEVELS} different values of {', '.join(values.columns)}."
        )
    return sorted(levels)


def binned_factor(value: Column, edges: Sequence[int]) -> Factor:
    """Bin a value using a lookup array up to the last edge. ``edges`` must be ascending, positive lower bounds."""
    levels = np.searchsorted(edges, np.arange(edges[-1] + 1), side="right").astype(
        np.int32
    )
    index = least(greatest(value, lit(0)), lit(edges[-1])).cast("int")
    return Factor(when(value.isNotNull(), get(lit(levels), index)), len(edges) + 1)


def numeric_answer(question: str) -> Column:
    """Return a valid answer as a number, with weights in pounds and heights in inches."""
    convert = {"weight2": recodes.pounds, "height3": recodes.inches}.get(question)
    return convert(col(question)) if convert else valid(question)


def build_factor(question: str) -> Factor:
    """Build the factor for a question, or for 'smoking', which is derived from two questions."""
    if question == "smoking":
        return categorical_factor(smoking_status(), SMOKING_LEVELS)
    if question == "checkup1":
        return categorical_factor(col(question), (1, 2, 3, 4, 8))
    if question in BIN_EDGES:
        return binned_factor(numeric_answer(question), BIN_EDGES[question])
    low, high = ANSWER_RANGES[question]
    return Factor((valid(question) - low).cast("int"), high - low + 1)
