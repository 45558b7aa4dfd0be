"""Fact tables at order or order item grain. Join inputs are first reduced to one row per key to avoid fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.functions.numbers import cents
from tidymart.layouts import DELIVERED, ESTIMATED, PURCHASED
from tidymart.operators.duplicates import first_per_key, total
from tidymart.operators.joins import lookup
from tidymart.operators.missing import drop_incomplete, is_complete, require_values
from tidymart.operators.validation import require_unique
from tidymart.plans.marketplace import Marketplace, delay_days, delivery_days
from tidymart.plans.preparation.categories import (
    CATEGORY,
    ENGLISH_CATEGORY,
    with_english_category,
)
from tidymart.sources.tables import store_result


def order_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each order's status, delivery times, customer state, score and totals, then validate key uniqueness."""
    market = Marketplace(spark, data_dir)
    items = market.distinct("order_items").groupBy("order_id")
    items = items.agg(
        F.count("*").alias("n_items"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    )
    payments = (
        market.distinct("order_payments")
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid_total"))
    )
    # All four inputs are already partitioned by order_id, so these joins add no shuffle.
    orders = (
        market.orders("customer_id", "order_status", PURCHASED, DELIVERED, ESTIMATED)
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(market.review_scores(), "order_id", "left")
    )
    facts = market.with_customer(orders, "customer_state").select(
        "order_id",
        "order_status",
        F.col(PURCHASED).alias("purchased_at"),
        delivery_days().alias("delivery_days"),
        delay_days().alias("delay_days"),
        "customer_state",
        "review_score",
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "price_total",
        "freight_total",
        "paid_total",
    )
    stored = store_result(facts, output, "order_facts")
    require_unique(stored, ["order_id"], "Table order_facts")
    return stored


def _first_complete_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return first_per_key(drop_incomplete(df).select(key, *columns, ROW_NO), [key]).drop(
        ROW_NO
    )


def item_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write distinct order items enriched with their cleaned product, English category and cleaned seller."""
    market = Marketplace(spark, data_dir)
    products = _first_complete_per_key(
        market.table("products"), "product_id", CATEGORY, "product_weight_g"
    )
    products = with_english_category(products, market.table("category_translation"))
    products = products.select(
        "product_id", CATEGORY, ENGLISH_CATEGORY, "product_weight_g"
    )
    sellers = _first_complete_per_key(
        market.table("sellers"), "seller_id", "seller_city", "seller_state"
    )

    items = market.distinct("order_items")
    items = items.select(
        ROW_NO, "order_id", "product_id", "seller_id", "price", "freight_value"
    )
    items = lookup(items, products, "product_id", keys_like=market.table("order_items"))
    items = lookup(items, sellers, "seller_id", keys_like=market.table("order_items"))
    return store_result(items, output, "item_details")


def _select_amounts(
    df: DataFrame, amount_columns: list[str], is_payment: bool
) -> DataFrame:
    amount = sum(F.coalesce(cents(F.col(name)), F.lit(0)) for name in amount_columns)
    derived_columns = {
        "is_payment": F.lit(is_payment),
        "cents": amount,
        "known": is_complete(df, amount_columns),
    }
    return (
        require_values(df, ["order_id"])
        .withColumns(derived_columns)
        .select("order_id", *derived_columns)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's deduplicated item charges against its payments, in integer cents."""
    market = Marketplace(spark, data_dir)
    charges = _select_amounts(
        market.distinct("order_items"), ["price", "freight_value"], is_payment=False
    )
    payments = _select_amounts(
        market.distinct("order_payments"), ["payment_value"], is_payment=True
    )
    is_payment = F.col("is_payment")
    due = total(F.when(~is_payment, F.col("cents")))
    paid = total(F.when(is_payment, F.col("cents")))
    status = (
        F.when(F.bool_and(is_payment), "no_items")
        .when(~F.bool_or(is_payment), "no_payments")
        .when(~F.bool_and("known"), "incomplete")
        .when(paid == due, "match")
        .when(paid > due, "overpaid")
        .otherwise("underpaid")
    )
    orders = charges.unionByName(payments).groupBy("order_id")
    return orders.agg(
        due.alias("due_cents"), paid.alias("paid_cents"), status.alias("status")
    )
