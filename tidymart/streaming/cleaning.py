"""Clean order and review streams using the same rules as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidymart.functions.times import parse_timestamp
from tidymart.layouts import PURCHASED
from tidymart.operators.columns import data_columns
from tidymart.operators.missing import normalize_missing
from tidymart.operators.validation import require_whole_numbers
from tidymart.plans.preparation.rules import (
    cleaned_reviews,
    first_reviews,
    parse_orders,
)
from tidymart.sources.batches import DEFAULT_BATCHES
from tidymart.sources.files import resolve_output_folder
from tidymart.sources.keyed_table import KeyedTable
from tidymart.sources.tables import load_raw
from tidymart.streaming.runtime import backfill, start
from tidymart.streaming.state import deduplicate_stream


def start_order_cleaning(
    orders: DataFrame,
    folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that appends deduplicated order rows with a valid purchase timestamp.

    ``row_no`` is dropped because duplicates can arrive in any order.
    """
    valid_df = normalize_missing(orders).where(
        parse_timestamp(F.col(PURCHASED)).isNotNull()
    )
    # The file sink's metadata log guarantees exactly-once output.
    writer = parse_orders(
        deduplicate_stream(valid_df, data_columns(orders))
    ).writeStream.format("parquet")
    return start(
        orders.sparkSession,
        writer.option("path", f"{folder}/table"),
        folder,
        interval,
        state_partitions,
    )


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Backfill :func:`start_order_cleaning` from ``data_dir`` and return the cleaned orders."""
    folder = resolve_output_folder(spark, output, "order_stream")
    tables = {"shop_orders": load_raw(spark, data_dir, "shop_orders")}
    backfill(start_order_cleaning, tables, folder, n_batches, state_partitions)
    return spark.read.parquet(f"{folder}/table")


def get_review_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the cleaned reviews table, which keeps each review's lowest ``row_no`` regardless of arrival order."""
    return KeyedTable(spark, f"{folder}/table", ["review_id"], first_reviews)


def start_review_cleaning(
    reviews: DataFrame,
    folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts cleaned reviews into the table returned by :func:`get_review_table`.

    An invalid score fails the micro-batch before any of its rows are written.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        require_whole_numbers(batch_df, "review_score")
        get_review_table(batch_df.sparkSession, folder).upsert(
            cleaned_reviews(batch_df)
        )

    writer = normalize_missing(reviews).writeStream.foreachBatch(upsert_batch)
    return start(reviews.sparkSession, writer, folder, interval, state_partitions)


def stream_clean_reviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill :func:`start_review_cleaning` from ``data_dir`` and return the cleaned reviews."""
    folder = resolve_output_folder(spark, output, "review_stream")
    backfill(
        start_review_cleaning,
        {"order_reviews": load_raw(spark, data_dir, "order_reviews")},
        folder,
        n_batches,
    )
    return get_review_table(spark, folder).read()
