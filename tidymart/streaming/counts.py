"""Running counts that are updated as late and duplicate rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidymart.functions.times import parse_timestamp
from tidymart.layouts import PURCHASED
from tidymart.operators.columns import data_columns
from tidymart.operators.missing import (
    count_missing_per_row,
    normalize_missing,
    require_values,
)
from tidymart.sources.batches import DEFAULT_BATCHES
from tidymart.sources.files import resolve_output_folder
from tidymart.sources.tables import load_raw
from tidymart.streaming.runtime import backfill
from tidymart.streaming.state import (
    deduplicate_stream,
    compute_running_counts,
    start_counts_upsert,
    read_counts,
)

STATE_COLUMN = "geolocation_state"
DATE_COLUMN = "purchase_date"


def start_geolocation_audit(
    locations: DataFrame,
    folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains row, missing-value and duplicate counts per ``geolocation_state``."""
    normalized_df = normalize_missing(locations)
    sum_exprs = {"n_rows": F.lit(1), "n_missing": count_missing_per_row(normalized_df)}
    counts_df = compute_running_counts(
        normalized_df,
        STATE_COLUMN,
        sum_exprs,
        deduplicate_stream(normalized_df, data_columns(normalized_df)),
        "n_first",
    )
    audit_df = counts_df.selectExpr(
        STATE_COLUMN, *sum_exprs, "n_rows - n_first AS n_duplicates"
    )
    return start_counts_upsert(
        audit_df, STATE_COLUMN, folder, interval, state_partitions
    )


def stream_geolocation_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Backfill :func:`start_geolocation_audit` from ``data_dir`` and return the final counts."""
    folder = resolve_output_folder(spark, output, "geolocation_stream")
    tables = {"geolocation": load_raw(spark, data_dir, "geolocation")}
    backfill(start_geolocation_audit, tables, folder, n_batches, state_partitions)
    return read_counts(spark, folder, STATE_COLUMN)


def start_daily_orders(
    orders: DataFrame,
    folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains row and distinct order counts per purchase date, with no cutoff for late data."""
    purchase_date = parse_timestamp(F.col(PURCHASED)).cast("date")
    dated_df = require_values(
        normalize_missing(orders).select("order_id", purchase_date.alias(DATE_COLUMN)),
        [DATE_COLUMN],
    )
    distinct_orders_df = deduplicate_stream(
        require_values(dated_df, ["order_id"]), [DATE_COLUMN, "order_id"]
    )
    counts_df = compute_running_counts(
        dated_df, DATE_COLUMN, {"n_rows": F.lit(1)}, distinct_orders_df, "n_orders"
    )
    return start_counts_upsert(
        counts_df, DATE_COLUMN, folder, interval, state_partitions
    )


def stream_daily_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Backfill :func:`start_daily_orders` from ``data_dir`` and return the final counts."""
    folder = resolve_output_folder(spark, output, "daily_order_stream")
    tables = {"shop_orders": load_raw(spark, data_dir, "shop_orders")}
    backfill(start_daily_orders, tables, folder, n_batches, state_partitions)
    return read_counts(spark, folder, DATE_COLUMN)
