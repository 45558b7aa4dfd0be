"""Incrementally maintained catalogue of cleaned products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO, columns
from tidymart.operators.columns import data_columns
from tidymart.operators.missing import drop_incomplete, normalize_missing
from tidymart.sources.batches import DEFAULT_BATCHES, simulate_at_least_once
from tidymart.sources.files import resolve_output_folder
from tidymart.sources.keyed_table import KeyedTable
from tidymart.sources.tables import load_raw

LAST_ROW_NO = "last_row_no"


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    data_cols = columns(data_columns(rows.drop(LAST_ROW_NO)))
    deduplicated = rows.groupBy(*data_cols).agg(
        F.min(ROW_NO).alias(ROW_NO), F.max(LAST_ROW_NO).alias(LAST_ROW_NO)
    )
    return deduplicated.select(ROW_NO, LAST_ROW_NO, *data_cols)


def catalogue(spark: SparkSession, folder: str) -> KeyedTable:
    """The stored table of distinct complete rows, each with the first and the last place it was seen in."""
    return KeyedTable(spark, f"{folder}/table", ["product_id"], _deduplicate_rows)


def merge_products(batch: DataFrame, folder: str) -> None:
    """Clean a batch of products and upsert it into the catalogue. Earlier batches are not needed."""
    complete_rows = drop_incomplete(normalize_missing(batch))
    catalogue(batch.sparkSession, folder).upsert(
        complete_rows.withColumn(LAST_ROW_NO, F.col(ROW_NO))
    )


def merge_product_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill the cleaned catalogue from the products in ``data_dir``, and return it."""
    folder = resolve_output_folder(spark, output, "catalogue")
    for _, batch in simulate_at_least_once(
        load_raw(spark, data_dir, "products"), n_batches
    ):
        merge_products(batch, folder)
    return catalogue(spark, folder).read()
