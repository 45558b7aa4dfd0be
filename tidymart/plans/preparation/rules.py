"""Per-table cleaning rules shared by batch, incremental and streaming jobs.

Every function expects missing values to be normalized to null and returns a lazily evaluated DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tidymart.functions.numbers import strict_int
from tidymart.functions.times import format_timestamp, parse_timestamp
from tidymart.layouts import (
    ORDER_TIMES,
    PURCHASED,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_TIMESTAMP_COLUMNS,
)
from tidymart.operators.columns import derive_columns, drop_columns, replace_columns
from tidymart.operators.duplicates import distinct_rows, first_per_key
from tidymart.operators.missing import drop_incomplete, require_values


def parse_times(
    df: DataFrame, cols: Sequence[str], parsers: Mapping[str, Column] | None = None
) -> DataFrame:
    """Parse string columns as timestamps using the standard formats, or apply ``parsers`` if provided."""
    return (
        df.withColumns(dict(parsers))
        if parsers
        else replace_columns(df, cols, parse_timestamp)
    )


def cleaned_catalogue(df: DataFrame) -> DataFrame:
    """Drop incomplete product or seller rows and deduplicate, keeping the first occurrence."""
    return distinct_rows(drop_incomplete(df))


def parse_orders(
    orders: DataFrame, parsers: Mapping[str, Column] | None = None
) -> DataFrame:
    """Parse the five order timestamps and add a ``_clean`` string column in the standard format for each."""
    return derive_columns(
        parse_times(orders, ORDER_TIMES, parsers), ORDER_TIMES, format_timestamp
    )


def filter_purchased_orders(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed orders with a non-null purchase timestamp."""
    return require_values(parsed_df, [PURCHASED])


def cleaned_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate and parse orders, dropping those without a purchase timestamp.

    Deduplication runs before parsing, so rows that differ only in timestamp format are all kept.
    """
    return filter_purchased_orders(parse_orders(distinct_rows(orders)))


def first_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate by review ID, keeping the first occurrence regardless of score or timestamp."""
    return first_per_key(reviews, ["review_id"])


def cleaned_reviews(
    reviews: DataFrame,
    parsers: Mapping[str, Column] | None = None,
    to_whole: Callable[[Column], Column] = strict_int,
) -> DataFrame:
    """Drop comment columns, keep the first row per review ID, parse timestamps and convert scores to integers.

    Only rows retained by deduplication are converted, so callers should validate all scores beforehand.
    """
    deduped_df = first_reviews(drop_columns(reviews, REVIEW_COMMENT_COLUMNS))
    return replace_columns(
        parse_times(deduped_df, REVIEW_TIMESTAMP_COLUMNS, parsers),
        ["review_score"],
        to_whole,
    )
