"""Helpers to select, replace, add and drop columns. Unknown column names always raise an error."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidymart.functions.names import ROW_NO, column, columns


def data_columns(
    df: DataFrame, data_type: type | tuple[type, ...] = DataType
) -> list[str]:
    """Return all column names except ``row_no`` in schema order, optionally filtered by Spark data type."""
    return [
        field.name
        for field in df.schema
        if field.name != ROW_NO and isinstance(field.dataType, data_type)
    ]


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a ``ValueError`` listing any of the named columns that are missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the columns {missing}; it has {df.columns}"
        )


def select_column(df: DataFrame, name: str) -> DataFrame:
    """Select a single column by name."""
    require_columns(df, [name])
    return df.select(column(name))


def replace_columns(
    df: DataFrame, names: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Replace each named column with the result of ``transform``, in a single projection."""
    return derive_columns(df, names, transform, suffix="")


def derive_columns(
    df: DataFrame,
    names: Sequence[str],
    transform: Callable[[Column], Column],
    suffix: str = "_clean",
) -> DataFrame:
    """Append a transformed copy of each named column, in the order of ``names``."""
    require_columns(df, names)
    return df.withColumns({name + suffix: transform(column(name)) for name in names})


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    require_columns(df, names)
    return df.drop(*names)


def cells(
    df: DataFrame, names: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns to long format: the ``keep`` columns, ``column_name`` and ``value``.

    In long format, any number of columns can be processed with one scan and one shuffle.
    """
    require_columns(df, names)
    if not names:
        null_cols = [
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast(value_type).alias("value"),
        ]
        return df.where(F.lit(False)).select(*columns(keep), *null_cols)
    value_cols = [column(name).cast(value_type).alias(name) for name in names]
    return df.select(*columns(keep), *value_cols).unpivot(
        columns(keep), columns(names), "column_name", "value"
    )
