"""Checks for invalid non-null values. Cleaning keeps these, as it only handles missing values and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from tidymart.operators.frames import union_named_tables
from tidymart.operators.validation import rule_report
from tidymart.sources.tables import load_tables

ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
PAYMENT_TYPES = ("credit_card", "debit_card", "bank_slip", "voucher")

_ID = "RLIKE '^[0-9a-f]{32}$'"
_STATE = "RLIKE '^[A-Z]{2}$'"

VALUE_RULES = {
    "geolocation": {
        "geolocation_lat": "BETWEEN -90 AND 90",
        "geolocation_lng": "BETWEEN -180 AND 180",
        "geolocation_state": _STATE,
    },
    "shop_customers": {"customer_id": _ID, "customer_state": _STATE},
    "shop_orders": {"order_id": _ID, "order_status": f"IN {ORDER_STATUSES}"},
    "order_items": {"order_id": _ID, "price": "> 0", "freight_value": ">= 0"},
    "order_payments": {
        "order_id": _ID,
        "payment_type": f"IN {PAYMENT_TYPES}",
        "payment_installments": "> 0",
        "payment_value": "> 0",
    },
    "order_reviews": {"review_id": _ID, "review_score": "IN (1, 2, 3, 4, 5)"},
    "products": {
        "product_id": _ID,
        "product_category_name": "RLIKE '^[a-z0-9_]+$'",
        "product_weight_g": "> 0",
    },
    "sellers": {"seller_id": _ID, "seller_state": _STATE},
}


def value_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violation count and first violating row for each column with a validation rule."""
    tables = load_tables(spark, data_dir, VALUE_RULES)
    return union_named_tables(
        {name: rule_report(df, VALUE_RULES[name]) for name, df in tables.items()}
    )
