"""Expressions for parsing RFC 4180 CSV lines.

Spark's CSV reader assumes the same column order in all files, pads short lines and skips empty ones. Schemas
vary between input files and every line must be accounted for, so lines are read as text and split here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers make the JVM match iteratively, which avoids a stack overflow on long lines.
_NUMBER = r"-?[0-9]{1,15}+(?:\.[0-9]++)?+"
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMERIC_FIELD = rf'(?:{_NUMBER}|"(?:{_NUMBER})?+")?+'


def _all_fields_match(line: Column, field_pattern: str) -> Column:
    return line.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        _all_fields_match(line, _FIELD), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    content = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header(header: Column) -> Column:
    """Parse a header line into lowercase column names."""
    return transform(split_fields(header), lambda field: lower(unquote(field)))


def is_number(text: Column) -> Column:
    """Check whether the text is a plain decimal number whose integer part is exactly representable as a double."""
    return text.rlike(rf"\A{_NUMBER}\z")


def is_numeric_line(line: Column) -> Column:
    """Check whether every field in the line, quoted or not, is numeric or empty."""
    return _all_fields_match(line, _NUMERIC_FIELD)


def clear_field(fields: Column, position: Column) -> Column:
    """Replace the field at the zero-based position with an empty string."""
    before = F.slice(fields, 1, position)
    after = F.slice(fields, position + 2, size(fields))
    return concat(before, array(lit("")), after)
