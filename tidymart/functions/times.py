"""Timezone-naive timestamp functions, independent of the session time zone and daylight saving time."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_FORMATS = ("yyyy-M-d H:m:s", "yyyy-M-d H:m", "yyyy-M-d")
SECONDS_PER_DAY = 86400

_STANDARD_TIMESTAMP_REGEX = r"\A(?!0000)\d{4}-\d\d?-\d\d?(?: \d\d?:\d\d?(?::\d\d?)?)?\z"


def parse_timestamp(text: Column, formats: Sequence[str] = STANDARD_FORMATS) -> Column:
    """Parse the entire, untrimmed string with the first matching format; return null if none match.

    The standard formats use a fast path: one regex checks the syntax and a cast validates the date.
    """
    if tuple(formats) == STANDARD_FORMATS:
        return F.when(
            text.rlike(_STANDARD_TIMESTAMP_REGEX), text.try_cast("timestamp_ntz")
        )
    return F.coalesce(*[parse_in_format(text, time_format) for time_format in formats])


def parse_in_format(text: Column, time_format: str) -> Column:
    """Parse the string with a Spark datetime pattern; return null on failure.

    The string is parsed as UTC, because Spark would shift a local time that falls in a daylight saving gap.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit("|Z")), F.lit(f"{time_format}|X"))
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(instant)


def format_timestamp(time: Column) -> Column:
    """Format as zero-padded ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which applies the session time zone."""
    return F.substring(time.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def format_month(time: Column) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return F.substring(time.cast("date").cast("string"), 1, len("yyyy-MM"))


def month_index(month: Column) -> Column:
    """Convert a ``yyyy-MM`` string to an index that increases by one per calendar month."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast(
        "int"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from start to end; negative if end precedes start."""
    return (end - start).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from start to end."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return the calendar days from start to end, ignoring the time of day."""
    return F.datediff(end.cast("date"), start.cast("date"))
