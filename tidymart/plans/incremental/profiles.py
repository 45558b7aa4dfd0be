"""Incremental profiling of numeric columns from partial aggregates stored per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import column
from tidymart.operators.partials import merge_moments, partial_moments
from tidymart.operators.profile import aggregate_per_column
from tidymart.sources.batches import DEFAULT_BATCHES, simulate_at_least_once
from tidymart.sources.files import resolve_output_folder
from tidymart.sources.parquet import write_table
from tidymart.sources.tables import load

PROFILED_COLUMNS = ("order_item_id", "price", "freight_value")


def store_batch_summary(
    batch: DataFrame, batch_id: int, cols: Sequence[str], folder: str
) -> None:
    """Write one row of partial aggregates per column in ``cols``, overwriting any earlier summary of the batch."""
    aggs = {
        name: [
            F.count("*").alias("n_rows"),
            *partial_moments(column(name).cast("double")),
        ]
        for name in cols
    }
    write_table(
        aggregate_per_column(batch, aggs), f"{folder}/summaries/batch_id={batch_id}"
    )


def combined_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the batch summaries into one profile without rereading the source data."""
    n_rows = F.sum("n_rows").alias("n_rows")
    n_missing = F.expr("sum(n_rows - count)").alias("n_missing")
    return merge_moments(
        spark.read.parquet(f"{folder}/summaries"), ["column_name"], n_rows, n_missing
    )


def merge_profile_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill the summaries from the order items in ``data_dir``, and return the combined profile.

    Each value of ``n_batches`` gets its own folder, since mixing batches from different splits would double-count rows.
    """
    folder = (
        f"{resolve_output_folder(spark, output, 'item_profile')}/cut_into_{n_batches}"
    )
    for batch_id, batch in simulate_at_least_once(
        load(spark, data_dir, "order_items"), n_batches
    ):
        store_batch_summary(batch, batch_id, PROFILED_COLUMNS, folder)
    return combined_profile(spark, folder)
