"""Type inference and casting for columns read as strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidymart.functions.names import column
from tidymart.functions.numbers import PARSERS, parse_saved_integer
from tidymart.operators.columns import data_columns, require_columns
from tidymart.operators.missing import normalize_missing


def inferred_type(text: Column) -> Column:
    """Build an aggregate returning the first of ``bigint``, ``double`` and ``boolean`` that fits all values.

    Nulls are ignored. The result is ``string`` if no type fits or all values are null. Timestamps are never inferred.
    """
    candidate_types = [
        F.when(F.bool_and(F.when(text.isNotNull(), parse(text).isNotNull())), dtype)
        for dtype, parse in PARSERS.items()
    ]
    return F.coalesce(*candidate_types, F.lit("string"))


def _convert_or_fail(name: str, dtype: str) -> Column:
    if dtype not in PARSERS:
        raise ValueError(
            f"Cannot read {name} as {dtype}; the types are {['string', *PARSERS]}"
        )
    text = column(name)
    parse_error = F.raise_error(
        F.concat(F.lit(f"Column {name} holds a value that is no {dtype}: "), text)
    )
    parse = parse_saved_integer if dtype == "bigint" else PARSERS[dtype]
    return F.when(text.isNotNull(), F.coalesce(parse(text), parse_error))


def apply_types(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. An unparseable value fails the query instead of becoming null.

    Integers may be formatted as ``42.0``, which is how pandas writes integer columns with missing values.
    """
    require_columns(df, dtypes)
    return df.withColumns(
        {
            name: _convert_or_fail(name, dtype)
            for name, dtype in dtypes.items()
            if dtype != "string"
        }
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Replace NA strings with null and cast each string column to its inferred type."""
    normalized_df = normalize_missing(df)
    string_cols = data_columns(df, StringType)
    if not string_cols:
        return normalized_df
    dtypes = normalized_df.agg(
        *[inferred_type(column(name)) for name in string_cols]
    ).first()
    return apply_types(normalized_df, dict(zip(string_cols, dtypes, strict=True)))
