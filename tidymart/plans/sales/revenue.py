"""Reports on category revenue, payment mix and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.functions.times import month_index, format_month
from tidymart.layouts import PURCHASED
from tidymart.operators.duplicates import total
from tidymart.operators.joins import lookup
from tidymart.operators.missing import require_values
from tidymart.plans.marketplace import Marketplace
from tidymart.plans.preparation.categories import (
    CATEGORY,
    ENGLISH_CATEGORY,
    with_english_category,
)


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct items, orders and revenue by purchase month and category.

    Uses the English category name, falling back to the original name and then to ``unknown``.
    """
    market = Marketplace(spark, data_dir)
    order_months = market.purchases().select(
        "order_id", format_month(F.col(PURCHASED)).alias("purchase_month")
    )
    products = with_english_category(
        market.products(CATEGORY), market.table("category_translation")
    )
    products = products.select(
        "product_id", F.coalesce(ENGLISH_CATEGORY, CATEGORY).alias("category")
    )

    items = market.distinct("order_items").select(
        ROW_NO, "order_id", "product_id", "price"
    )
    items = lookup(items, products, "product_id", keys_like=market.table("order_items"))
    items = lookup(
        items, order_months, "order_id", "inner", keys_like=market.table("order_items")
    )
    return items.groupBy(
        "purchase_month", F.coalesce("category", F.lit("unknown")).alias("category")
    ).agg(
        F.count("*").alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"),
        total("price").alias("revenue"),
    )


def payment_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct payments by customer state and type: count, share of state, value and mean installments."""
    market = Marketplace(spark, data_dir)
    states = market.with_customer(market.orders("customer_id"), "customer_state").drop(
        "customer_id"
    )
    payments = market.distinct("order_payments")
    payments = lookup(
        payments, states, "order_id", "inner", keys_like=market.table("order_payments")
    )
    grouped = require_values(payments, ["customer_state", "payment_type"]).groupBy(
        "customer_state", "payment_type"
    )
    n_payments = F.count("*")
    return grouped.agg(
        n_payments.alias("n_payments"),
        (
            n_payments / F.sum(n_payments).over(Window.partitionBy("customer_state"))
        ).alias("share"),
        total("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("mean_installments"),
    )


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order counts and retention rates for buyer cohorts, defined by first purchase month.

    Orders are pre-aggregated by buyer and month, so each window partition has at most one row per calendar month.
    """
    purchases = Marketplace(spark, data_dir).buyer_purchases()
    activity = purchases.groupBy(
        "customer_unique_id", format_month(F.col(PURCHASED)).alias("month")
    ).count()
    activity = activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id"))
    )
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    cohorts = activity.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.sum("count").alias("n_orders"), F.count("*").alias("n_buyers")
    )
    cohort_size = F.first("n_buyers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.withColumn("share", F.col("n_buyers") / cohort_size)
