"""Helpers for referencing columns whose names may contain dots, spaces or backticks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_NO = "row_no"
"""A row's position in its source. It determines which row is "first" and is never treated as data."""


def quote_identifier(name: str) -> str:
    """Quote and escape the name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_sql_safe_name(name: str) -> bool:
    """Return whether the name is safe in SQL text, where Spark substitutes ``${...}`` even inside backticks."""
    return "${" not in name


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the columns with exactly these names."""
    return [column(name) for name in names]
