"""Join order and review streams, regardless of which side arrives first."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidymart.functions.numbers import truncate
from tidymart.functions.times import parse_timestamp
from tidymart.layouts import PURCHASED
from tidymart.operators.joins import ROWS_PER_BUCKET, grid_join
from tidymart.operators.missing import normalize_missing, require_values
from tidymart.sources.batches import DEFAULT_BATCHES
from tidymart.sources.files import Scratch, resolve_output_folder
from tidymart.sources.parquet import write_table
from tidymart.sources.tables import load_raw
from tidymart.streaming.runtime import backfill, start
from tidymart.streaming.state import deduplicate_stream


def _union_order_and_review_events(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union purchase and review events into one stream, dropping those without an ``order_id`` or ``time``."""
    purchased_at, answered_at = (
        parse_timestamp(F.col(name)) for name in (PURCHASED, "review_answer_timestamp")
    )
    purchases_df = normalize_missing(orders).select(
        "order_id", purchased_at.alias("time"), F.lit("purchase").alias("side")
    )
    review_events_df = normalize_missing(reviews).select(
        "order_id",
        answered_at.alias("time"),
        F.lit("answer").alias("side"),
        "review_id",
        truncate(F.col("review_score")).alias("review_score"),
    )
    return require_values(
        purchases_df.unionByName(review_events_df, allowMissingColumns=True),
        ["order_id", "time"],
    )


def _join_orders_to_reviews(
    left_events_df: DataFrame, right_events_df: DataFrame, slice_rows: int
) -> DataFrame:
    purchases_df = left_events_df.where("side = 'purchase'").selectExpr(
        "order_id", "time AS purchased_at"
    )
    reviews_df = (
        right_events_df.where("side = 'answer'")
        .drop("side")
        .withColumnRenamed("time", "answered_at")
    )
    joined_df = grid_join(purchases_df, reviews_df, "order_id", slice_rows).where(
        "answered_at >= purchased_at"
    )
    return joined_df.select(
        "order_id", "review_id", "review_score", "purchased_at", "answered_at"
    )


def match_batch(
    arrivals: DataFrame, batch_id: int, folder: str, slice_rows: int = ROWS_PER_BUCKET
) -> None:
    """Write a micro-batch's purchase and review events to ``seen`` and the new matches they produce to ``table``.

    Both outputs are partitioned by ``batch_id``, so a retried micro-batch overwrites its own partitions.
    """
    spark = arrivals.sparkSession
    new_df = write_table(arrivals, f"{folder}/seen/batch_id={batch_id}")
    seen_df = spark.read.schema(new_df.schema).parquet(f"{folder}/seen")
    previous_df = seen_df.where(F.col("batch_id") < batch_id).drop("batch_id")
    with Scratch(spark):
        matches_df = _join_orders_to_reviews(
            new_df, previous_df.unionByName(new_df), slice_rows
        ).union(_join_orders_to_reviews(previous_df, new_df, slice_rows))
        write_table(matches_df, f"{folder}/table/batch_id={batch_id}")


def start_review_matching(
    orders: DataFrame,
    reviews: DataFrame,
    folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
    slice_rows: int = ROWS_PER_BUCKET,
) -> StreamingQuery:
    """Start a query that appends distinct order-review matches where the review was answered at or after purchase.

    Both sides are first deduplicated in a single state store, which prevents join fan-out from duplicates and makes
    every match unique. Skewed orders with many purchase timestamps and many reviews are split into buckets of
    ``slice_rows`` rows on both sides.
    """
    events_df = _union_order_and_review_events(orders, reviews)
    process_batch = partial(match_batch, folder=folder, slice_rows=slice_rows)
    writer = deduplicate_stream(events_df, events_df.columns).writeStream.foreachBatch(
        process_batch
    )
    return start(orders.sparkSession, writer, folder, interval, state_partitions)


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches written so far by :func:`start_review_matching`."""
    return spark.read.parquet(f"{folder}/table").drop("batch_id")


def stream_order_reviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Backfill :func:`start_review_matching` from ``data_dir`` and return the order-review matches."""
    folder = resolve_output_folder(spark, output, "order_review_stream")
    tables = {
        name: load_raw(spark, data_dir, name)
        for name in ("shop_orders", "order_reviews")
    }
    backfill(start_review_matching, tables, folder, n_batches, state_partitions)
    return read_matches(spark, folder)
