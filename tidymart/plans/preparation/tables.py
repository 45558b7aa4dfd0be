"""Entry points for auditing or cleaning one table. See :mod:`.table_jobs` for what each job writes to ``output``."""

from pyspark.sql import DataFrame, SparkSession

from tidymart.plans.preparation.table_jobs import run_table_job
from tidymart.sources.tables import ResultFolder, load_raw


def _load_and_run_job(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> ResultFolder:
    return run_table_job(
        name, load_raw(spark, data_dir, name), ResultFolder.for_job(spark, output, name)
    )


def audit_geolocation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report shape and non-null, missing and duplicate counts for geolocation. ``*`` marks table-level metrics."""
    return _load_and_run_job(spark, data_dir, "geolocation", output)["metrics"]


def audit_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report shape and non-null, missing and duplicate counts for customers, plus zip code prefix statistics."""
    return _load_and_run_job(spark, data_dir, "shop_customers", output)["metrics"]


def audit_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report non-null, first-occurrence and duplicate counts for order items, plus exact freight statistics."""
    return _load_and_run_job(spark, data_dir, "order_items", output)["metrics"]


def audit_order_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report non-null, first-occurrence and duplicate counts for payments."""
    return _load_and_run_job(spark, data_dir, "order_payments", output)["metrics"]


def clean_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop incomplete and duplicate product rows. Distinct rows that share an ID are all kept."""
    return _load_and_run_job(spark, data_dir, "products", output)["table"]


def clean_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop incomplete and duplicate seller rows. Distinct rows that share an ID are all kept."""
    return _load_and_run_job(spark, data_dir, "sellers", output)["table"]


def clean_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return deduplicated orders that have a purchase timestamp, with parsed and formatted timestamp columns."""
    return _load_and_run_job(spark, data_dir, "shop_orders", output)["table"]


def clean_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first row per review ID, with parsed timestamps and an integer score.

    An invalid score in any input row fails the job.
    """
    return _load_and_run_job(spark, data_dir, "order_reviews", output)["table"]
