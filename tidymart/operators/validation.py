"""Data quality checks that scan every row and either fail fast or report violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO, column, columns, quote_identifier
from tidymart.functions.numbers import whole_number
from tidymart.operators.columns import require_columns
from tidymart.operators.profile import aggregate_per_column


class DataError(ValueError):
    """Raised when data violates a constraint that a job depends on."""


def require_whole_numbers(df: DataFrame, name: str) -> None:
    """Raise :class:`DataError` unless every value in the column can be truncated to a 64-bit integer."""
    require_columns(df, [name])
    error_cols = [ROW_NO, name] if ROW_NO in df.columns else [name]
    invalid_rows = df.where(whole_number(column(name)).isNull())
    n_invalid, first_invalid = invalid_rows.agg(
        F.count("*"), F.min(F.struct(*columns(error_cols)))
    ).first()
    if n_invalid:
        raise DataError(
            f"{name} is missing, infinite or no number in {n_invalid} row(s), first in {first_invalid.asDict()}"
        )


def require_unique(
    df: DataFrame, keys: Sequence[str], table: str = "The table"
) -> None:
    """Raise :class:`DataError` if any rows have duplicate ``keys``."""
    require_columns(df, keys, table)
    duplicate_keys = (
        df.groupBy(F.struct(*columns(keys)).alias("key")).count().where("count > 1")
    )
    n_duplicate_keys, first_key = duplicate_keys.agg(F.count("*"), F.min("key")).first()
    if n_duplicate_keys:
        raise DataError(
            f"{table} has {n_duplicate_keys} repeated key(s), first {first_key.asDict()}"
        )


def rule_report(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Validate each column's non-missing values against its ``rule``, a SQL predicate such as ``BETWEEN 1 AND 5``.

    Scans the data once and returns, per column, ``n_checked``, the violation count ``n_broken``, and ``first_row_no``,
    the row number of the first violation.
    """
    require_columns(df, [ROW_NO, *rules])

    def build_rule_aggs(name: str) -> list[Column]:
        is_violation = column(name).isNotNull() & ~F.expr(
            f"{quote_identifier(name)} {rules[name]}"
        )
        return [
            F.lit(rules[name]).alias("rule"),
            F.count(column(name)).alias("n_checked"),
            F.count_if(is_violation).alias("n_broken"),
            F.min(F.when(is_violation, F.col(ROW_NO))).alias("first_row_no"),
        ]

    return aggregate_per_column(df, {name: build_rule_aggs(name) for name in rules})
