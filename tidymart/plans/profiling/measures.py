"""Distributions, outliers and correlations for prices, freight, weights and coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.operators.correlation import correlations
from tidymart.operators.distributions import histograms
from tidymart.operators.joins import lookup
from tidymart.operators.outliers import find_iqr_outliers, sigma_clip
from tidymart.operators.profile import COLUMN_ID, unpivot_tables, with_column_names
from tidymart.plans.marketplace import Marketplace
from tidymart.plans.preparation.categories import CATEGORY
from tidymart.sources.tables import load_columns

AMOUNTS = {
    "order_items": ["price", "freight_value"],
    "order_payments": ["payment_value"],
}
MEASURES = {
    **AMOUNTS,
    "products": ["product_weight_g"],
    "geolocation": ["geolocation_lat", "geolocation_lng"],
}
PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_photos_qty")


def numeric_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = 20
) -> DataFrame:
    """Compute equal-width histograms of the main measures for distribution plots."""
    tables = load_columns(spark, data_dir, MEASURES)
    return with_column_names(
        tables, histograms(unpivot_tables(tables, "double"), [COLUMN_ID], n_bins)
    ).drop("table_name")


def clip_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices, freight and payments after iterative sigma clipping at three standard deviations."""
    tables = load_columns(spark, data_dir, AMOUNTS)
    values = with_column_names(tables, unpivot_tables(tables, "double"))
    return sigma_clip(values, [name for names in AMOUNTS.values() for name in names])


def freight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items whose freight is an IQR outlier within their product category."""
    market = Marketplace(spark, data_dir)
    items = market.table("order_items").select(ROW_NO, "product_id", "freight_value")
    items = lookup(items, market.products(CATEGORY), "product_id", "inner")
    outliers = find_iqr_outliers(
        items.select(ROW_NO, CATEGORY, F.col("freight_value").alias("value")), CATEGORY
    )
    return outliers.withColumnRenamed("value", "freight_value")


def item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations between order item price, freight, product size and review score."""
    market = Marketplace(spark, data_dir)
    items = market.table("order_items").select(
        ROW_NO, "order_id", "product_id", "price", "freight_value"
    )
    with_measures = lookup(items, market.products(*PRODUCT_MEASURES), "product_id")
    with_scores = lookup(
        with_measures, market.review_scores(), "order_id", keys_like=items
    )
    return correlations(
        with_scores, ["price", "freight_value", *PRODUCT_MEASURES, "review_score"]
    )
