"""Missing value definitions and helpers."""

from collections.abc import Callable, Iterable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values in delimited files; matches the pandas defaults.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
FLOAT_TYPES = ("float", "double")

_NA_VALUES_SQL = ", ".join(f"'{na_value}'" for na_value in NA_VALUES)
_MAX_NA_LENGTH = max(map(len, NA_VALUES))


def null_if_na_string(text_sql: str) -> Column:
    """Return the value of a SQL string expression, or null if it exactly matches one of ``NA_VALUES``.

    The length check skips the set lookup for ids and long strings.
    """
    is_na = f"octet_length({text_sql}) <= {_MAX_NA_LENGTH} AND {text_sql} IN ({_NA_VALUES_SQL})"
    return F.expr(f"if({is_na}, NULL, {text_sql})")


def null_if_nan(number: Column) -> Column:
    """Replace NaN with null, since Spark would otherwise count, sum and sort it as a value."""
    return F.when(~F.isnan(number), number)


def tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: list[Column]
) -> Column:
    """Reduce expressions as a balanced tree, keeping the plan shallow for any number of inputs."""
    while len(exprs) > 1:
        exprs = [*exprs[2:], combine(exprs[0], exprs[1])]
    return exprs[0]


def count_true(flags: Iterable[Column]) -> Column:
    """Count the flags that are true in each row."""
    return tree_reduce(add, [flag.cast("int") for flag in flags] or [F.lit(0)])
