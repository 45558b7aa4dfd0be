"""Detecting and dropping missing values.

Operators treat a value as missing if it is null or NaN. NA strings are specific to raw input and are
converted to null once, by :func:`normalize_missing`, when a raw table is loaded.
"""

from collections.abc import Sequence
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.missing import (
    FLOAT_TYPES,
    NA_VALUES,
    tree_reduce,
    count_true,
    null_if_na_string,
    null_if_nan,
)
from tidymart.functions.names import column, is_sql_safe_name, quote_identifier
from tidymart.operators.columns import data_columns, require_columns


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    replacements = {
        name: null_if_nan(column(name))
        for name, dtype in df.dtypes
        if dtype in FLOAT_TYPES
    }
    return df.withColumns(replacements) if replacements else df


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN and NA strings with null, so that missing values have a single representation."""

    def na_to_null(name: str) -> Column:
        if is_sql_safe_name(name):
            return null_if_na_string(quote_identifier(name))
        return F.when(~column(name).isin(*NA_VALUES), column(name))

    replacements = {
        name: na_to_null(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return (
        nans_to_null(df).withColumns(replacements) if replacements else nans_to_null(df)
    )


def missing_flags(
    df: DataFrame, cols: Sequence[str] | None = None
) -> dict[str, Column]:
    """Map each of ``cols`` (default: all data columns) to an expression that is true when its value is missing."""
    cols = data_columns(df) if cols is None else cols
    require_columns(df, cols)
    float_cols = {name for name, dtype in df.dtypes if dtype in FLOAT_TYPES}
    exprs = {name: column(name) for name in cols}
    return {
        name: expr.isNull() | expr.isNaN() if name in float_cols else expr.isNull()
        for name, expr in exprs.items()
    }


def count_missing_per_row(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Return an expression that counts the missing values in each row."""
    return count_true(missing_flags(df, cols).values())


def is_complete(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no missing values. Unlike ``dropna``, it is pushed down for source columns."""
    return ~tree_reduce(or_, list(missing_flags(df, cols).values()) or [F.lit(False)])


def missing_mask(df: DataFrame) -> DataFrame:
    """Replace each data column with a boolean indicating whether its value is missing."""
    return df.withColumns(missing_flags(df))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any data column."""
    return df.where(is_complete(df))


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``cols``. Other columns are not checked."""
    return df.where(is_complete(df, cols))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows per combination of missing columns: ``pattern`` (``-`` for none), ``n_columns`` and ``n_rows``."""
    flags = missing_flags(df)
    aliases = {name: f"gap_{index}" for index, name in enumerate(flags)}
    counts = df.groupBy(
        *[flags[name].alias(alias) for name, alias in aliases.items()]
    ).agg(F.count("*").alias("n_rows"))
    n_columns = count_true(F.col(alias) for alias in aliases.values())
    pattern = F.concat_ws(
        ",", *[F.when(F.col(alias), name) for name, alias in aliases.items()]
    )
    return counts.select(
        F.when(n_columns > 0, pattern).otherwise("-").alias("pattern"),
        n_columns.alias("n_columns"),
        "n_rows",
    )
