"""Timestamp format inference. A format is a date pattern, optionally followed by a time pattern."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pattern that starts with a numeric month also covers its day-first variant.
COMMON_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyyMMdd",
    "MMM d yyyy",
    "d MMM yyyy",
    "M/d/yyyy",
    "M/d/yy",
    "M.d.yyyy",
)
COMMON_TIME_FORMATS = (
    *("", " H:m", " H:m:s", " H:m:s.S", " h:m a", " h:m:s a"),
    *("'T'H:m:s", "'T'H:m:s.S", "'T'H:m:s'Z'", "'T'H:m:s.S'Z'"),
)
ALL_DATE_FORMATS = (*COMMON_DATE_FORMATS, "M-d-yyyy")
ALL_TIME_FORMATS = (*COMMON_TIME_FORMATS, "'T'H:m")

_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_TWO_DIGIT_YEAR_START = 1969
_SYMBOL_TO_REGEX = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "yy": r"(?<year>\d\d)",
    "MMM": f"(?<month>{'|'.join(_MONTHS)})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "H": r"(?<hour>[01]?\d|2[0-3])",
    "h": r"(?<hour>0?[1-9]|1[0-2])",
    "m": r"(?<minute>[0-5]?\d)",
    "s": r"(?<second>[0-5]?\d)",
    "S": r"(?<fraction>\d{1,6})",
    "a": "(?<half>AM|PM)",
    ".": r"\.",
    "'": "",
}
_SYMBOL = re.compile("|".join(map(re.escape, _SYMBOL_TO_REGEX)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _extract_fields(
    text: Column, patterns: Sequence[str], names: Sequence[str], suffix_regex: str = ""
) -> Column:
    """Return an array of the first matching pattern and its named groups (``0`` if absent), or null if none match."""
    candidates = []
    for pattern in patterns:
        regex = (
            r"\A"
            + _SYMBOL.sub(lambda match: _SYMBOL_TO_REGEX[match[0]], pattern)
            + suffix_regex
            + r"\z"
        )
        template = "|".join(
            [
                pattern,
                *[f"${{{name}}}" if f"<{name}>" in regex else "0" for name in names],
            ]
        )
        candidates.append(
            F.when(text.rlike(regex), F.regexp_replace(text, regex, template))
        )
    return F.split(F.coalesce(*candidates), r"\|")


def _parse_date_and_time(date_fields: Column, time_fields: Column) -> Column:
    (date_pattern, year, month, day), (
        time_pattern,
        hour,
        minute,
        second,
        fraction,
        am_pm,
    ) = (
        [fields[index] for index in range(n_fields)]
        for fields, n_fields in ((date_fields, 4), (time_fields, 6))
    )
    full_year = _TWO_DIGIT_YEAR_START + F.pmod(
        year.cast("int") - _TWO_DIGIT_YEAR_START, 100
    )
    year = F.when(F.length(year) == 2, full_year.cast("string")).otherwise(year)
    month = F.when(
        F.length(month) == 3, F.array_position(F.lit(_MONTHS), month).cast("string")
    ).otherwise(month)
    hour = hour.cast("int")
    hour = (
        F.when(am_pm == "0", hour)
        .when(am_pm == "AM", hour % 12)
        .otherwise(hour % 12 + 12)
    )

    def build_timestamp(*month_and_day: Column) -> Column:
        time_of_day = F.concat(
            F.concat_ws(":", hour, minute, second), F.lit("."), fraction
        )
        return F.concat_ws(
            " ", F.concat_ws("-", year, *month_and_day), time_of_day
        ).try_cast("timestamp_ntz")

    has_ambiguous_order = date_pattern.rlike(r"\AM[^M]")
    parsed = F.struct(
        F.concat(date_pattern, time_pattern).alias("format"),
        has_ambiguous_order.alias("has_order"),
        build_timestamp(month, day).alias("month_first"),
        F.when(has_ambiguous_order, build_timestamp(day, month))
        .otherwise(build_timestamp(month, day))
        .alias("day_first"),
    )
    return F.when(time_fields.isNotNull(), parsed)


def infer_timestamp(
    text: Column,
    date_formats: Sequence[str] = ALL_DATE_FORMATS,
    time_formats: Sequence[str] = ALL_TIME_FORMATS,
) -> Column:
    """Parse an entire, untrimmed string into candidate timezone-naive timestamps; return null if no format matches.

    The result is a struct of ``format``, the matched format in month-first form; ``has_order``, whether day and month
    could be swapped; and ``month_first`` and ``day_first``, the timestamp under each order, null for an invalid date.
    Two-digit years map to 1969 through 2068, and ``Z`` causes no time zone conversion.
    """

    def parse_with_time(date_fields: Column) -> Column:
        time_fields = _extract_fields(
            date_fields[4],
            time_formats,
            ["hour", "minute", "second", "fraction", "half"],
        )
        return evaluate_once(
            time_fields, lambda fields: _parse_date_and_time(date_fields, fields)
        )

    return evaluate_once(
        _extract_fields(
            text,
            date_formats,
            ["year", "month", "day", "rest"],
            r"(?<rest>(?:[ T][^|]*+)?)",
        ),
        parse_with_time,
    )


def day_first_format(month_first_format: Column) -> Column:
    """Return the format string with its leading month and day swapped."""
    return F.regexp_replace(month_first_format, r"\AM([^M])d", "d$1M")


def resolve_timestamp(parsed: Column, day_first: Column) -> Column:
    """Select the day-first or month-first timestamp from an :func:`infer_timestamp` result."""
    return F.when(day_first, parsed["day_first"]).otherwise(parsed["month_first"])
