"""Timestamp format profiling, inference and parsing for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import column
from tidymart.functions.spellings import (
    day_first_format,
    evaluate_once,
    infer_timestamp,
    resolve_timestamp,
)
from tidymart.functions.times import STANDARD_FORMATS, parse_timestamp
from tidymart.operators.columns import cells
from tidymart.operators.frames import fill_missing_keys


def _parse_standard_formats(df: DataFrame) -> DataFrame:
    """Parse ``value`` into ``time`` and add the matching ``standard_format``; both are null if no format matches."""
    n_colons = F.expr("octet_length(value) - octet_length(replace(value, ':'))")
    formats_by_colon_count = F.lit(sorted(STANDARD_FORMATS, key=len))
    parsed = df.withColumn("time", parse_timestamp(F.col("value")))
    return parsed.withColumn(
        "standard_format",
        F.when(F.col("time").isNotNull(), F.get(formats_by_colon_count, n_colons)),
    )


def time_format_report(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Report each column's missing and unparseable counts, matches per standard format, and timestamp range."""
    parsed = _parse_standard_formats(cells(df, col_names, "string"))
    is_seconds_format, is_minutes_format, is_date_only = (
        F.col("standard_format") == fmt for fmt in STANDARD_FORMATS
    )
    conditions = {
        "n_missing": F.col("value").isNull(),
        "n_seconds": is_seconds_format,
        "n_minutes": is_minutes_format,
        "n_date_only": is_date_only,
        "n_unparsed": F.expr("value IS NOT NULL AND time IS NULL"),
    }
    report = parsed.groupBy("column_name").agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
    return fill_missing_keys(
        report,
        [(name,) for name in col_names],
        "column_name string",
        zeros=list(conditions),
    )


def _with_parse_candidates(df: DataFrame) -> DataFrame:
    # Using a generator (explode) makes Spark parse each string once, however many ``reading`` fields are accessed.
    return df.withColumn("reading", F.explode(F.array(infer_timestamp(F.col("value")))))


def infer_formats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Infer the timestamp formats of the strings in ``value`` for each group.

    If a format can be day-first or month-first, the order that parses more values is used for the whole group, with
    ties resolved as day-first. Returns one row per group with ``n_present`` and ``formats``, most frequent first.
    Each entry holds the ``format``, its ``n_parsed`` count, the ``earliest`` and ``latest`` timestamps, and
    ``is_ambiguous``, which is true if the other order parses just as many values.
    """

    def summarize_order(date_order: str, time_format: Column) -> Column:
        timestamp = F.col(f"reading.{date_order}")
        bounds = F.min(timestamp).alias("earliest"), F.max(timestamp).alias("latest")
        return F.struct(
            F.count(timestamp).alias("n_parsed"), time_format.alias("format"), *bounds
        ).alias(date_order)

    candidates = _with_parse_candidates(df).select(
        "*", "reading.format", "reading.has_order"
    )
    format_stats = candidates.groupBy(*group_cols, "format", "has_order").agg(
        F.count("value").alias("n_present"),
        summarize_order("month_first", F.col("format")),
        summarize_order("day_first", day_first_format(F.col("format"))),
    )
    best_match = F.expr(
        "if(day_first.n_parsed >= month_first.n_parsed, day_first, month_first)"
    )
    best_match = best_match.withField(
        "is_ambiguous",
        F.expr("has_order AND day_first.n_parsed = month_first.n_parsed"),
    )
    matched_formats = F.sort_array(
        F.collect_list(F.when(best_match["n_parsed"] > 0, best_match)), asc=False
    )
    return format_stats.groupBy(*group_cols).agg(
        F.sum("n_present").alias("n_present"), matched_formats.alias("formats")
    )


def parse_with_inferred_formats(text: Column, formats: Column) -> Column:
    """Parse a timestamp string using the formats inferred for its group, returning null on failure.

    Standard formats are unambiguous, so they are always inferred when they match and can use the fast path.
    """
    inferred = evaluate_once(
        infer_timestamp(text),
        lambda candidates: resolve_timestamp(
            candidates, ~F.array_contains(formats, candidates["format"])
        ),
    )
    return F.coalesce(parse_timestamp(text), inferred)


def infer_day_month_order(
    candidates: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Infer each group's day/month order from the strings in ``value`` and their parse candidates in ``reading``.

    ``is_day_first`` is true if more values parse day-first. ``is_undecided`` is true if some values depend on the order
    and both orders parse equally many. ``n_lost`` counts the ``n_present`` values that fail to parse in the chosen order.
    """
    counts = candidates.groupBy(*group_cols).agg(
        F.count("value").alias("n_present"),
        F.count("reading.month_first").alias("by_month"),
        F.count("reading.day_first").alias("by_day"),
        F.expr(
            "count_if(reading.has_order AND reading.month_first IS NOT NULL) AS n_ordered"
        ),
    )
    return counts.selectExpr(
        *group_cols,
        "by_day > by_month AS is_day_first",
        "by_day = by_month AND n_ordered > 0 AS is_undecided",
        "n_present",
        "n_present - greatest(by_day, by_month) AS n_lost",
    )


def infer_time_parsers(df: DataFrame, col_names: Sequence[str]) -> dict[str, Column]:
    """Build an expression for each string column that parses timestamps in any supported format.

    :func:`infer_day_month_order` determines the order from all values in the column. If it is ambiguous, follow
    convention: dot-separated dates are day-first and all others are month-first.
    """
    date_orders = infer_day_month_order(
        _with_parse_candidates(cells(df, col_names, "string")), ["column_name"]
    ).collect()
    day_first_cols = {row.column_name for row in date_orders if row.is_day_first}
    ambiguous_cols = {row.column_name for row in date_orders if row.is_undecided}

    def build_parser(name: str) -> Column:
        def resolve_candidates(candidates: Column) -> Column:
            is_dot_separated = candidates["format"].startswith("M.")
            return resolve_timestamp(
                candidates,
                (
                    is_dot_separated
                    if name in ambiguous_cols
                    else F.lit(name in day_first_cols)
                ),
            )

        return F.coalesce(
            parse_timestamp(column(name)),
            evaluate_once(infer_timestamp(column(name)), resolve_candidates),
        )

    return {name: build_parser(name) for name in col_names}


def infer_and_parse_times(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Convert string columns to timestamps using :func:`infer_time_parsers`."""
    return df.withColumns(infer_time_parsers(df, col_names))
