"""Cleaning impact reports: rows dropped per step, rejection reasons and distribution shifts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidymart.functions.names import ROW_NO
from tidymart.functions.times import parse_timestamp
from tidymart.layouts import PURCHASED
from tidymart.operators.columns import data_columns
from tidymart.operators.distributions import compare_distributions
from tidymart.operators.duplicates import flag_duplicates, deduplicate_with_counts
from tidymart.operators.frames import union_named_tables
from tidymart.operators.missing import is_complete, normalize_missing
from tidymart.operators.profile import COLUMN_ID, reindex_by_column, unpivot_tables
from tidymart.plans.preparation.rules import cleaned_catalogue, cleaned_reviews
from tidymart.plans.preparation.steps import catalogue_steps, order_steps, review_steps
from tidymart.session import run_concurrently
from tidymart.sources.files import resolve_output_folder
from tidymart.sources.parquet import write_table
from tidymart.sources.tables import load_raw, load_tables

CLEANED_TABLES = ("products", "sellers", "shop_orders", "order_reviews")


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows, columns and missing values on input and after every cleaning step."""
    tables = load_tables(spark, data_dir, CLEANED_TABLES)
    return union_named_tables(
        {
            "products": catalogue_steps(deduplicate_with_counts(tables["products"])),
            "sellers": catalogue_steps(deduplicate_with_counts(tables["sellers"])),
            "shop_orders": order_steps(deduplicate_with_counts(tables["shop_orders"])),
            "order_reviews": review_steps(tables["order_reviews"]),
        }
    )


def _rejection_conditions(table_name: str, df: DataFrame) -> dict[str, Column]:
    """Map each rejection reason to its condition, in the order the cleaning rules are applied."""
    is_duplicate = F.col("is_duplicate")
    if table_name == "order_reviews":
        return {"repeated_id": is_duplicate}
    if table_name == "shop_orders":
        return {
            "duplicate": is_duplicate,
            "no_purchase_time": F.col(PURCHASED).isNull(),
            "bad_purchase_time": parse_timestamp(F.col(PURCHASED)).isNull(),
        }
    return {"incomplete": ~is_complete(df), "duplicate": is_duplicate}


def quarantine(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows rejected by cleaning, with a ``reason`` and, for duplicates, ``first_row_no``."""
    dedup_keys = (
        ["review_id"] if table_name == "order_reviews" else data_columns(raw_df)
    )
    flagged_df = flag_duplicates(
        normalize_missing(raw_df.withColumn("__original", F.struct("*"))), dedup_keys
    )
    reason = F.coalesce(
        *[
            F.when(cond, label)
            for label, cond in _rejection_conditions(table_name, raw_df).items()
        ]
    )
    first_row_no = F.when(
        F.col("reason").isin("duplicate", "repeated_id"), F.col("first_row_no")
    )
    rejected_df = flagged_df.withColumn("reason", reason).where("reason IS NOT NULL")
    return rejected_df.select(
        "__original.*", "reason", first_row_no.alias("first_row_no")
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each table's rejected rows under its name and return their row numbers and rejection reasons."""
    folder = resolve_output_folder(spark, output, "rejected_rows")

    def write_quarantine(name: str) -> DataFrame:
        rejected_df = write_table(
            quarantine(name, load_raw(spark, data_dir, name)), f"{folder}/{name}"
        )
        return rejected_df.select(ROW_NO, "reason", "first_row_no")

    return union_named_tables(run_concurrently(spark, write_quarantine, CLEANED_TABLES))


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of numeric product columns and review scores before and after cleaning."""
    products, reviews = load_tables(
        spark, data_dir, ["products", "order_reviews"]
    ).values()
    numeric_cols = data_columns(products, NumericType)
    before = {
        "products": products.select(*numeric_cols),
        "order_reviews": reviews.select("review_score"),
    }
    after = {
        "products": cleaned_catalogue(products).select(*numeric_cols),
        "order_reviews": cleaned_reviews(reviews).select("review_score"),
    }
    shifts = compare_distributions(
        unpivot_tables(before, "double"), unpivot_tables(after, "double"), [COLUMN_ID]
    )
    return reindex_by_column(before, shifts, zeros=["n_before", "n_after"])
