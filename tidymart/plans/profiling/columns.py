"""Exact column-level profiles of all record tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tidymart.functions.missing import count_true
from tidymart.functions.names import ROW_NO, columns
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators import missing, profile
from tidymart.operators.columns import data_columns
from tidymart.operators.frames import report_per_table
from tidymart.operators.ordering import head, enumerate_rows
from tidymart.session import run_concurrently
from tidymart.sources.tables import (
    load,
    load_by_position,
    load_columns,
    load_raw,
    load_tables,
)

CATEGORY_COLUMNS = {
    "geolocation": ["geolocation_city", "geolocation_state"],
    "shop_customers": ["customer_city", "customer_state"],
    "sellers": ["seller_city", "seller_state"],
    "shop_orders": ["order_status"],
    "order_payments": ["payment_type"],
    "products": ["product_category_name"],
}
TYPED_TABLES = ("lineitem", "orders", "events", "documents", "embeddings")


def select_columns_by_type(
    tables: Mapping[str, DataFrame], data_type: type
) -> dict[str, DataFrame]:
    """Select each table's data columns of the given Spark type, omitting tables that have none."""
    return {
        name: df.select(*columns(cols))
        for name, df in tables.items()
        if (cols := data_columns(df, data_type))
    }


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type, non-null count and missing count of every column."""
    return report_per_table(load_tables(spark, data_dir), profile.table_info)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of every numeric column."""
    return profile.describe_numbers(
        select_columns_by_type(load_tables(spark, data_dir), NumericType)
    )


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and most frequent value of every string column."""
    return profile.describe_texts(
        select_columns_by_type(load_tables(spark, data_dir), StringType)
    )


def value_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent cities, states, order statuses, payment types and product categories."""
    return profile.top_values(load_columns(spark, data_dir, CATEGORY_COLUMNS), k)


def missing_mask(
    spark: SparkSession, data_dir: str, table: str = "shop_orders"
) -> DataFrame:
    """Return a boolean mask of the table's missing values, with an ``n_missing`` count per row."""
    mask = missing.missing_mask(load(spark, data_dir, table))
    return mask.withColumn("n_missing", count_true(columns(data_columns(mask))))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns go missing together and in what ``share`` of rows, so what dropping incomplete rows costs."""
    patterns = report_per_table(load_tables(spark, data_dir), missing.missing_patterns)
    return patterns.withColumn(
        "share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("table_name")),
    )


def preview_tables(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` raw rows of each table in file order, each serialized as a JSON ``record``."""

    def preview(df: DataFrame) -> DataFrame:
        record = F.to_json(
            F.struct(*columns(data_columns(df))), {"ignoreNullFields": "false"}
        )
        return enumerate_rows(head(df, n)).select(
            "position", ROW_NO, record.alias("record")
        )

    return report_per_table(
        run_concurrently(
            spark, lambda name: load_raw(spark, data_dir, name), TABLE_SCHEMAS
        ),
        preview,
    )


def audit_any_schema(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = TYPED_TABLES
) -> DataFrame:
    """Shape, missing cells, repeats and complete rows of tables that are already typed, whatever their schema.

    In such tables only null and NaN are missing; every text is a value. Every column is data, whatever its name.
    """
    dfs = run_concurrently(
        spark, lambda name: load_by_position(spark, data_dir, name), tables
    )
    counts_df = report_per_table(dfs, profile.table_counts)
    return counts_df.select(
        "table_name",
        "n_rows",
        "n_columns",
        "n_missing",
        "n_duplicates",
        "n_complete",
        "n_clean",
    )
