"""Single-column recodes: integer casts, null filling, outlier handling and unit conversion."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, signum, when

# Metric weights and heights are encoded as 9000 plus kilograms or centimetres.
METRIC_OFFSET = 9000
METRIC_CODES = (9001, 9998)
# Imperial heights are encoded as feet x 100 plus inches.
IMPERIAL_HEIGHT_CODES = (200, 711)
# Sentinel codes: unknown, metric with no value, and refused.
MISSING_MEASURE_CODES = (7777, 9000, 9999)
POUNDS_PER_KILOGRAM = 2.2
CENTIMETRES_PER_INCH = 2.54


def to_integer(number: Column) -> Column:
    """Round a double half away from zero to a BIGINT.

    Adding the largest double below 0.5 and truncating matches ``round`` for every double, but avoids its per-value
    decimal conversion.
    """
    return (number + signum(number) * math.nextafter(0.5, 0)).cast("long")


def is_metric(measure: Column) -> Column:
    """Check whether a weight or height is encoded in kilograms or centimetres."""
    return measure.between(*METRIC_CODES)


def is_imperial_height(height: Column) -> Column:
    """Check whether a height is encoded in feet and inches."""
    return height.between(*IMPERIAL_HEIGHT_CODES)


def metric_to_pounds(weight: Column) -> Column:
    """Convert a metric weight code to pounds, rounding down (9085 -> 187)."""
    return floor((weight - METRIC_OFFSET) * POUNDS_PER_KILOGRAM)


def metric_to_inches(height: Column) -> Column:
    """Convert a metric height code to inches, rounding down (9170 -> 66)."""
    return floor((height - METRIC_OFFSET) / CENTIMETRES_PER_INCH)


def imperial_to_inches(height: Column) -> Column:
    """Convert a feet-and-inches code to inches (505 -> 65)."""
    return floor(height / 100) * 12 + height % 100


@dataclass(frozen=True)
class Rule:
    """A named recode rule: values matching ``applies`` are replaced with the result of ``rewrite`` (0 by default)."""

    name: str
    applies: Callable[[Column], Column]
    rewrite: Callable[[Column], Column] = lambda _: lit(0)


# Maps each column to its rules, in order of precedence.
Rules = Mapping[str, Sequence[Rule]]


def recode(value: Column, rules: Sequence[Rule]) -> Column:
    """Apply the first matching rule to a value, or leave it unchanged if none match."""
    result = value
    for rule in reversed(rules):
        result = when(rule.applies(value), rule.rewrite(value)).otherwise(result)
    return result


def zero_above(max_value: int, keep: Sequence[int] = ()) -> Rule:
    """Build a rule that sets values above ``max_value`` to 0, except for the sentinel codes in ``keep``."""
    return Rule("outlier_reset", lambda value: (value > max_value) & ~value.isin(*keep))


def zero_codes(codes: Sequence[int]) -> Rule:
    """Build a rule that replaces the given codes with 0."""
    return Rule("sentinel_zeroed", lambda value: value.isin(*codes))


FILL_NULL = Rule("null_filled", lambda value: value.isNull())
KILOGRAMS_TO_POUNDS = Rule("kilograms_converted", is_metric, metric_to_pounds)
FEET_TO_INCHES = Rule("feet_converted", is_imperial_height, imperial_to_inches)
CENTIMETRES_TO_INCHES = Rule("centimetres_converted", is_metric, metric_to_inches)


def pounds(weight: Column) -> Column:
    """Convert a metric or imperial weight to pounds; null if missing, unknown or refused."""
    return when(
        ~weight.isin(*MISSING_MEASURE_CODES), recode(weight, [KILOGRAMS_TO_POUNDS])
    )


def inches(height: Column) -> Column:
    """Convert a metric or imperial height to inches; null if missing, unknown or refused."""
    return when(
        ~height.isin(*MISSING_MEASURE_CODES),
        recode(height, [FEET_TO_INCHES, CENTIMETRES_TO_INCHES]),
    )
