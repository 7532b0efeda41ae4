"""Quoting for column names that come from data and may contain dots, spaces or backticks."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def in_backticks(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return col(in_backticks(name))
