"""Incrementally maintained table of each order's latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.functions.times import parse_timestamp
from tidymart.layouts import ORDER_TIMES, PURCHASED
from tidymart.operators.duplicates import last_per_key
from tidymart.operators.missing import normalize_missing, require_values
from tidymart.plans.preparation.rules import parse_times
from tidymart.sources.batches import DEFAULT_BATCHES, simulate_at_least_once
from tidymart.sources.files import resolve_output_folder
from tidymart.sources.keyed_table import KeyedTable
from tidymart.sources.parquet import write_table
from tidymart.sources.tables import load_raw


def latest_orders(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table that keeps the row with the highest ``row_no`` for each order."""
    return KeyedTable(
        spark,
        f"{folder}/table",
        ["order_id"],
        lambda df: last_per_key(df, ["order_id"]),
    )


def merge_orders(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Upsert a batch of orders. Rows without an ID or a valid purchase timestamp go to the batch's ``quarantine``."""
    reason = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col(PURCHASED).isNull(), "no_purchase_time")
        .when(parse_timestamp(F.col(PURCHASED)).isNull(), "bad_purchase_time")
    )
    validated = normalize_missing(batch.withColumn("__original", F.struct("*"))).select(
        "__original.*", reason.alias("reason")
    )
    write_table(
        validated.where("reason IS NOT NULL"),
        f"{folder}/quarantine/batch_id={batch_id}",
    )

    accepted = require_values(
        parse_times(normalize_missing(batch), ORDER_TIMES), ["order_id", PURCHASED]
    )
    updates = accepted.select(
        "order_id", ROW_NO, "customer_id", "order_status", *ORDER_TIMES
    )
    latest_orders(batch.sparkSession, folder).upsert(updates)


def merge_order_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill the table of latest order states from the orders in ``data_dir``, and return it."""
    folder = resolve_output_folder(spark, output, "latest_orders")
    for batch_id, batch in simulate_at_least_once(
        load_raw(spark, data_dir, "shop_orders"), n_batches
    ):
        merge_orders(batch, batch_id, folder)
    return latest_orders(spark, folder).read()
