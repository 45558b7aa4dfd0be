"""Exports for downstream consumers: orders partitioned by purchase month, and tables as delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.delimited import SEPARATORS
from tidymart.functions.times import format_month, parse_timestamp
from tidymart.layouts import PURCHASED
from tidymart.operators.frames import prepend_literals, report_per_table, union_all
from tidymart.operators.profile import shape
from tidymart.operators.validation import require_whole_numbers
from tidymart.plans.preparation.rules import (
    cleaned_catalogue,
    cleaned_orders,
    cleaned_reviews,
)
from tidymart.session import run_concurrently
from tidymart.sources.delimited import write_delimited
from tidymart.sources.files import (
    list_names,
    resolve_output_folder,
    require_replaceable,
)
from tidymart.sources.tables import load, load_tables, write_tables

MONTH = "purchase_month"


def store_orders(orders: DataFrame, folder: str, month: str | None = None) -> DataFrame:
    """Clean orders, write them partitioned by purchase month, and return the full stored table.

    If ``month`` (``yyyy-MM``) is given, only that partition is cleaned and overwritten; otherwise the full table is.
    """
    require_replaceable(orders.sparkSession, folder)
    if month is not None:
        raw_ts = F.col(PURCHASED)
        orders = orders.where(
            raw_ts.startswith(month[:4])
            & (format_month(parse_timestamp(raw_ts)) == month)
        )
    cleaned_df = cleaned_orders(orders).withColumn(
        MONTH, format_month(F.col(PURCHASED))
    )
    # Rebalancing coalesces a small partition into one file and splits a large one across multiple tasks.
    writer = (
        cleaned_df.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH)
    )
    writer.option(
        "partitionOverwriteMode", "static" if month is None else "dynamic"
    ).parquet(folder)
    return orders.sparkSession.read.schema(cleaned_df.schema).parquet(folder)


def stored_months(spark: SparkSession, folder: str) -> list[str]:
    """List a stored table's purchase month partitions in ascending order."""
    return [
        name.removeprefix(f"{MONTH}=")
        for name in list_names(spark, folder)
        if name.startswith(f"{MONTH}=")
    ]


def write_orders_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write cleaned orders partitioned by month, reload only the latest partition, and return a monthly summary."""
    orders = load(spark, data_dir, "shop_orders")
    folder = f"{resolve_output_folder(spark, output, 'orders_by_month')}/table"
    stored_df = store_orders(orders, folder)
    if months := stored_months(spark, folder):
        stored_df = store_orders(orders, folder, months[-1])
    return stored_df.groupBy(MONTH).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.min(PURCHASED).alias("first_purchase"),
        F.max(PURCHASED).alias("last_purchase"),
    )


def write_reviews_delimited(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all reviews to the ``comma`` and ``tab`` folders and read them back, labelled by ``separator``."""
    reviews = load(spark, data_dir, "order_reviews")
    folder = resolve_output_folder(spark, output, "reviews_delimited")

    def write(name: str) -> DataFrame:
        return prepend_literals(
            write_delimited(reviews, f"{folder}/{name}", SEPARATORS[name]),
            separator=name,
        )

    return union_all(run_concurrently(spark, write, SEPARATORS).values())


def write_cleaned_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Write only the four cleaned tables as ``parquet``, ``csv`` or ``tsv`` and return their row and column counts."""
    rules = {
        "products": cleaned_catalogue,
        "sellers": cleaned_catalogue,
        "shop_orders": cleaned_orders,
        "order_reviews": cleaned_reviews,
    }
    tables = load_tables(spark, data_dir, rules)
    require_whole_numbers(tables["order_reviews"], "review_score")
    cleaned = {name: clean(tables[name]) for name, clean in rules.items()}
    return report_per_table(
        write_tables(
            cleaned, resolve_output_folder(spark, output, "cleaned_tables"), file_format
        ),
        shape,
    )
