"""Schemas, natural keys and foreign keys of the marketplace tables."""

from dataclasses import dataclass

TEXT = "string"
TIME = "time"
INTEGER = "bigint"
DECIMAL = "double"


@dataclass(frozen=True)
class Layout:
    """The data columns of a record table and their logical types, in file order."""

    kinds: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def times(self) -> list[str]:
        return [name for name, kind in self.kinds.items() if kind == TIME]

    @property
    def types(self) -> dict[str, str]:
        """Spark types of the raw data. Timestamps arrive as strings and are parsed during cleaning."""
        return {
            name: TEXT if kind == TIME else kind for name, kind in self.kinds.items()
        }


@dataclass(frozen=True)
class ForeignKey:
    """A child table column whose values should exist in the referenced parent table column."""

    child: str
    child_column: str
    parent: str
    parent_column: str


TABLE_SCHEMAS = {
    "geolocation": Layout(
        {
            "geolocation_zip_code_prefix": INTEGER,
            "geolocation_lat": DECIMAL,
            "geolocation_lng": DECIMAL,
            "geolocation_city": TEXT,
            "geolocation_state": TEXT,
        }
    ),
    "shop_customers": Layout(
        {
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            "customer_zip_code_prefix": INTEGER,
            "customer_city": TEXT,
            "customer_state": TEXT,
        },
        key=("customer_id",),
    ),
    "shop_orders": Layout(
        {
            "order_id": TEXT,
            "customer_id": TEXT,
            "order_status": TEXT,
            "order_purchase_timestamp": TIME,
            "order_approved_at": TIME,
            "order_delivered_carrier_date": TIME,
            "order_delivered_customer_date": TIME,
            "order_estimated_delivery_date": TIME,
        },
        key=("order_id",),
    ),
    "order_items": Layout(
        {
            "order_id": TEXT,
            "order_item_id": INTEGER,
            "product_id": TEXT,
            "seller_id": TEXT,
            "shipping_limit_date": TIME,
            "price": DECIMAL,
            "freight_value": DECIMAL,
        },
        key=("order_id", "order_item_id"),
    ),
    "order_payments": Layout(
        {
            "order_id": TEXT,
            "payment_sequential": INTEGER,
            "payment_type": TEXT,
            "payment_installments": INTEGER,
            "payment_value": DECIMAL,
        },
        key=("order_id", "payment_sequential"),
    ),
    "order_reviews": Layout(
        {
            "review_id": TEXT,
            "order_id": TEXT,
            "review_score": DECIMAL,
            "review_comment_title": TEXT,
            "review_comment_message": TEXT,
            "review_creation_date": TIME,
            "review_answer_timestamp": TIME,
        },
        key=("review_id",),
    ),
    "products": Layout(
        {
            "product_id": TEXT,
            "product_category_name": TEXT,
            "product_name_length": INTEGER,
            "product_description_length": INTEGER,
            "product_photos_qty": INTEGER,
            "product_weight_g": INTEGER,
            "product_length_cm": INTEGER,
            "product_height_cm": INTEGER,
            "product_width_cm": INTEGER,
        },
        key=("product_id",),
    ),
    "sellers": Layout(
        {
            "seller_id": TEXT,
            "seller_zip_code_prefix": INTEGER,
            "seller_city": TEXT,
            "seller_state": TEXT,
        },
        key=("seller_id",),
    ),
}

PURCHASED, APPROVED, HANDED_OVER, DELIVERED, ESTIMATED = ORDER_TIMES = TABLE_SCHEMAS[
    "shop_orders"
].times
REVIEW_TIMESTAMP_COLUMNS = TABLE_SCHEMAS["order_reviews"].times
REVIEW_COMMENT_COLUMNS = ["review_comment_title", "review_comment_message"]

RECORD_FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ForeignKey("order_items", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_payments", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_reviews", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey(
        "shop_customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)
CATEGORY_FOREIGN_KEY = ForeignKey(
    "products", "product_category_name", "category_translation", "product_category_name"
)
