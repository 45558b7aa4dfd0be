"""Strict numeric conversions. Unlike casts, they do not trim whitespace or accept suffixes or special literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?\d++\z"
_SAVED_INTEGER = r"\A[+-]?\d++(?:\.0*+)?\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DECIMAL_PARTS = r"\A([+-]?)(\d*+)\.?(\d*+)[eE]?(.*+)"
_BOOLEAN = r"(?i)\A(?:true|false)\z"
_DIGITS_BEFORE_POINT = r"\A([+-]?\d++)(?:\.\d*+)?\z"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint; return null for other input or on 64-bit overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a double; return null for other input."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_saved_integer(text: Column) -> Column:
    """Like :func:`parse_integer`, but allow a trailing ``.0``, as left by a round trip through floating point."""
    return F.when(
        text.rlike(_SAVED_INTEGER), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_whole(text: Column) -> Column:
    """Parse an exactly integral decimal, such as ``42.0`` or ``4.2e1``, as a bigint; otherwise return null.

    The decimal point is shifted with string operations to avoid rounding.
    """
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = F.rtrim(F.concat(int_part, frac_part), F.lit("0"))
    point_pos = F.length(int_part) + F.when(exponent == "", 0).otherwise(
        exponent.try_cast("int")
    ).cast("bigint")
    n_zeros = point_pos - F.length(digits)
    shifted = F.when(
        n_zeros.between(0, 18),
        F.concat(sign, digits, F.repeat(F.lit("0"), n_zeros.cast("int"))),
    )
    exact = F.when(digits == "", 0).otherwise(shifted.try_cast("bigint"))
    return F.coalesce(parse_saved_integer(text), F.when(text.rlike(_DECIMAL), exact))


def parse_boolean(text: Column) -> Column:
    """Parse case-insensitive ``true`` or ``false`` as a boolean; return null for other input."""
    return F.when(text.rlike(_BOOLEAN), text.try_cast("boolean"))


PARSERS = {"bigint": parse_integer, "double": parse_decimal, "boolean": parse_boolean}
"""String parsers by target type, in order of precedence for type inference."""


def truncate(number: Column) -> Column:
    """Truncate a number toward zero; return null if it is missing, is infinite or overflows 64 bits."""
    return number.try_cast("bigint")


def truncate_text(text: Column) -> Column:
    """Parse a decimal string and truncate it toward zero; return null for other input or on 64-bit overflow.

    Without an exponent the digits are parsed directly, since a double would lose precision on long numbers.
    """
    digits = F.regexp_extract(text, _DIGITS_BEFORE_POINT, 1)
    return F.when(digits != "", digits.try_cast("bigint")).otherwise(
        truncate(parse_decimal(text))
    )


def whole_number(value: Column) -> Column:
    """Truncate a number or string toward zero, or return null. The type check is resolved at planning time."""
    return F.when(
        F.typeof(value) == "string", truncate_text(value.cast("string"))
    ).otherwise(truncate(value))


def strict_int(value: Column) -> Column:
    """Like :func:`whole_number`, but fail the query if a value cannot be converted.

    Spark evaluates only the rows and columns that a result needs. To validate every row, use
    :func:`tidymart.operators.validation.require_whole_numbers`.
    """
    message = F.concat(
        F.lit("Cannot make a whole number of "),
        F.coalesce(value.cast("string"), F.lit("null")),
    )
    return F.coalesce(whole_number(value), F.raise_error(message))


def cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents, which sum without rounding errors."""
    return F.round(amount * 100).cast("bigint")
