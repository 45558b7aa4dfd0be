"""Individual cleaning steps, each applied to a full table in isolation. Defaults match the cleaning jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidymart.functions.numbers import strict_int
from tidymart.functions.times import STANDARD_FORMATS, format_timestamp, parse_timestamp
from tidymart.layouts import (
    TABLE_SCHEMAS,
    ORDER_TIMES,
    PURCHASED,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_TIMESTAMP_COLUMNS,
)
from tidymart.operators import columns, duplicates, missing
from tidymart.plans.preparation.rules import parse_times, parse_orders
from tidymart.sources.tables import load


def drop_incomplete(
    spark: SparkSession, data_dir: str, table: str = "products"
) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return missing.drop_incomplete(load(spark, data_dir, table))


def require_values(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_orders",
    names: Sequence[str] = (PURCHASED,),
) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return load(spark, data_dir, table, required=names)


def distinct_rows(
    spark: SparkSession, data_dir: str, table: str = "shop_orders"
) -> DataFrame:
    """Remove exact duplicate rows, keeping the first occurrence."""
    return duplicates.distinct_rows(load(spark, data_dir, table))


def first_per_key(
    spark: SparkSession, data_dir: str, table: str = "order_reviews"
) -> DataFrame:
    """Deduplicate a table by its natural key, keeping the first row for each key."""
    return duplicates.first_per_key(
        load(spark, data_dir, table),
        TABLE_SCHEMAS[table].key or TABLE_SCHEMAS[table].columns,
    )


def drop_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "order_reviews",
    names: Sequence[str] = tuple(REVIEW_COMMENT_COLUMNS),
) -> DataFrame:
    """Drop the given columns from a table."""
    return columns.drop_columns(load(spark, data_dir, table), names)


def parse_order_times(
    spark: SparkSession, data_dir: str, time_formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Parse the five order timestamp columns in place, keeping all rows. Unparseable values become null."""
    parse = partial(parse_timestamp, formats=time_formats)
    return columns.replace_columns(
        load(spark, data_dir, "shop_orders"), ORDER_TIMES, parse
    )


def parse_review_times(
    spark: SparkSession, data_dir: str, time_formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Parse the two review timestamp columns in place, keeping all rows."""
    parse = partial(parse_timestamp, formats=time_formats)
    return columns.replace_columns(
        load(spark, data_dir, "order_reviews"), REVIEW_TIMESTAMP_COLUMNS, parse
    )


def add_order_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order timestamps and add a standard-format ``_clean`` string column for each, keeping all rows."""
    return parse_orders(load(spark, data_dir, "shop_orders"))


def respell_times(
    spark: SparkSession, data_dir: str, table: str = "order_items"
) -> DataFrame:
    """Normalize a table's timestamps to the standard format, keeping them as strings."""
    time_columns = TABLE_SCHEMAS[table].times
    return columns.replace_columns(
        parse_times(load(spark, data_dir, table), time_columns),
        time_columns,
        format_timestamp,
    )


def make_whole_numbers(
    spark: SparkSession,
    data_dir: str,
    table: str = "order_reviews",
    names: Sequence[str] = ("review_score",),
) -> DataFrame:
    """Truncate the given columns to integers. A missing or infinite value fails the query."""
    return columns.replace_columns(load(spark, data_dir, table), names, strict_int)
