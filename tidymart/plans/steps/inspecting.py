"""Individual table profiling steps. Each defaults to the table that the audits run it on."""

from pyspark.sql import DataFrame, SparkSession

from tidymart.operators import columns, duplicates, ordering, profile
from tidymart.operators.frames import report_per_table
from tidymart.sources.tables import load, load_tables


def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and data columns of every record table."""
    return report_per_table(load_tables(spark, data_dir), profile.shape)


def head(
    spark: SparkSession, data_dir: str, table: str = "shop_orders", n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows of a table in file order."""
    return ordering.head(load(spark, data_dir, table), n)


def select_column(
    spark: SparkSession,
    data_dir: str,
    table: str = "order_items",
    name: str = "freight_value",
) -> DataFrame:
    """Select a single column from a table."""
    return columns.select_column(load(spark, data_dir, table), name)


def describe_column(
    spark: SparkSession,
    data_dir: str,
    table: str = "order_items",
    name: str = "freight_value",
) -> DataFrame:
    """Compute exact summary statistics for a single column."""
    return profile.describe_column(load(spark, data_dir, table), name)


def describe_table(
    spark: SparkSession, data_dir: str, table: str = "products"
) -> DataFrame:
    """Compute exact summary statistics for a table's numeric columns or, if it has none, its string columns."""
    return profile.describe_table(load(spark, data_dir, table))


def missing_by_column(
    spark: SparkSession, data_dir: str, table: str = "order_reviews"
) -> DataFrame:
    """Count the missing values in each column of a table."""
    return profile.missing_by_column(load(spark, data_dir, table))


def missing_total(
    spark: SparkSession, data_dir: str, table: str = "geolocation"
) -> DataFrame:
    """Count the missing values across all columns of a table."""
    return profile.missing_total(load(spark, data_dir, table))


def duplicate_count(
    spark: SparkSession, data_dir: str, table: str = "geolocation"
) -> DataFrame:
    """Count a table's duplicate rows, excluding first occurrences."""
    return duplicates.duplicate_count(load(spark, data_dir, table))


def duplicate_histogram(
    spark: SparkSession, data_dir: str, table: str = "order_items"
) -> DataFrame:
    """Count first occurrences versus duplicate rows in a table."""
    return duplicates.duplicate_histogram(load(spark, data_dir, table))


def sort_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "order_items",
    by: str = "freight_value",
    ascending: bool = False,
) -> DataFrame:
    """Sort a table by one column, with missing values last and ties in file order."""
    return ordering.sort_rows(load(spark, data_dir, table), by, ascending)


def top_k(
    spark: SparkSession,
    data_dir: str,
    table: str = "order_items",
    by: str = "freight_value",
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` rows with the highest values in one column, breaking ties by file order."""
    return ordering.top_k(load(spark, data_dir, table), by, k)
