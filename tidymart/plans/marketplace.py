"""Deduplicated entity views of the raw tables that can be joined without fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.functions.numbers import truncate
from tidymart.functions.times import calendar_days_between, days_between
from tidymart.layouts import DELIVERED, ESTIMATED, ORDER_TIMES, PURCHASED
from tidymart.operators.duplicates import distinct_rows, first_per_key, last_per_key
from tidymart.operators.joins import lookup
from tidymart.operators.missing import require_values
from tidymart.plans.preparation.rules import parse_times
from tidymart.sources.tables import load


def delivery_days() -> Column:
    """Return the fractional days from an order's purchase to its delivery."""
    return days_between(F.col(PURCHASED), F.col(DELIVERED))


def delay_days() -> Column:
    """Return the calendar days from an order's estimated to its actual delivery; negative if delivered early."""
    return calendar_days_between(F.col(ESTIMATED), F.col(DELIVERED))


class Marketplace:
    """Loads the marketplace tables and deduplicates them by key.

    Orders keep their last row, since later rows hold later states. Customers, sellers and products keep their first
    row, and each order keeps its first review. Rows with a null key are dropped. Entity methods take the columns that
    the caller needs, so that no others are read or shuffled.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, table_name: str) -> DataFrame:
        """Return all rows of a table, with missing values normalized to null."""
        if table_name not in self._tables:
            self._tables[table_name] = load(self._spark, self._data_dir, table_name)
        return self._tables[table_name]

    def distinct(self, table_name: str) -> DataFrame:
        """Return a table with duplicate rows removed."""
        return distinct_rows(self.table(table_name))

    def _keyed(self, table_name: str, key: str, cols: tuple[str, ...]) -> DataFrame:
        return require_values(self.table(table_name).select(key, *cols, ROW_NO), [key])

    def _first_rows(
        self, table_name: str, key: str, cols: tuple[str, ...]
    ) -> DataFrame:
        return first_per_key(self._keyed(table_name, key, cols), [key]).drop(ROW_NO)

    def orders(self, *cols: str) -> DataFrame:
        """Return the latest row per ``order_id``, with timestamps parsed."""
        orders = last_per_key(
            self._keyed("shop_orders", "order_id", cols), ["order_id"]
        ).drop(ROW_NO)
        return parse_times(orders, [name for name in cols if name in ORDER_TIMES])

    def purchases(self, *cols: str) -> DataFrame:
        """Return the orders that have a purchase timestamp, including that column."""
        return require_values(self.orders(PURCHASED, *cols), [PURCHASED])

    def customers(self, *cols: str) -> DataFrame:
        """Return the first row per ``customer_id``."""
        return self._first_rows("shop_customers", "customer_id", cols)

    def sellers(self, *cols: str) -> DataFrame:
        """Return the first row per ``seller_id``."""
        return self._first_rows("sellers", "seller_id", cols)

    def products(self, *cols: str) -> DataFrame:
        """Return the first row per ``product_id``."""
        return self._first_rows("products", "product_id", cols)

    def review_scores(self, *timestamp_cols: str) -> DataFrame:
        """Return the first review per ``order_id``, with ``review_score`` truncated and ``timestamp_cols`` parsed."""
        scores = self._first_rows(
            "order_reviews", "order_id", ("review_score", *timestamp_cols)
        )
        return parse_times(scores, timestamp_cols).withColumn(
            "review_score", truncate(F.col("review_score"))
        )

    def with_customer(self, orders: DataFrame, *cols: str) -> DataFrame:
        """Left join the given customer columns onto ``orders``."""
        return lookup(
            orders,
            self.customers(*cols),
            "customer_id",
            keys_like=self.table("shop_orders"),
        )

    def buyer_purchases(self) -> DataFrame:
        """Return the orders that have both a purchase timestamp and a ``customer_unique_id``."""
        purchases = self.with_customer(
            self.purchases("customer_id"), "customer_unique_id"
        )
        return require_values(purchases, ["customer_unique_id"])
