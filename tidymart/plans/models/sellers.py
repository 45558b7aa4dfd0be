"""Point-in-time seller features that avoid leakage by using only data available at the time of each purchase."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.layouts import DELIVERED, ESTIMATED, PURCHASED
from tidymart.operators.joins import lookup
from tidymart.operators.missing import require_values
from tidymart.operators.ordering import range_partition, running_totals
from tidymart.plans.marketplace import Marketplace, delay_days
from tidymart.sources.parquet import materialize
from tidymart.sources.tables import store_result

ANSWERED = "review_answer_timestamp"

_ORDER_SELLER_KEY = ["order_id", "seller_id"]
_SELLER_TIME_KEY = ["seller_id", "time"]
_HISTORY_METRICS = ("orders", "delivered", "late", "reviews", "scores")


def _build_event(timestamp_col: str, **increments: Column | int) -> Column:
    """Build an event struct of seller metric increments, timestamped no earlier than the order's purchase."""
    metrics = [
        F.coalesce(F.lit(increments.get(name, 0)).cast("bigint"), F.lit(0)).alias(name)
        for name in _HISTORY_METRICS
    ]
    return F.when(
        F.col(timestamp_col).isNotNull(),
        F.struct(F.greatest(PURCHASED, timestamp_col).alias("time"), *metrics),
    )


def seller_history_at_purchase(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the seller's order, delivery and review metrics as of purchase time, per order and seller.

    Orders, deliveries and reviews become events on the seller's timeline, and running totals avoid a self-join of
    each order with all earlier ones. The timeline is range partitioned, so a large seller is summed across partitions.
    """
    market = Marketplace(spark, data_dir)
    items = market.table("order_items")
    orders = market.purchases(DELIVERED, ESTIMATED).join(
        market.review_scores(ANSWERED), "order_id", "left"
    )
    order_sellers = require_values(
        items.select(*_ORDER_SELLER_KEY), _ORDER_SELLER_KEY
    ).distinct()
    sales = materialize(
        lookup(order_sellers, orders, "order_id", "inner", keys_like=items)
    )

    events = F.array(
        _build_event(PURCHASED, orders=1),
        _build_event(DELIVERED, delivered=1, late=delay_days() > 0),
        _build_event(ANSWERED, reviews=1, scores=F.col("review_score")),
    )
    timeline = sales.select("seller_id", F.inline(F.array_compact(events))).groupBy(
        _SELLER_TIME_KEY
    )
    timeline = timeline.agg(*[F.sum(name).alias(name) for name in _HISTORY_METRICS])
    history = running_totals(
        range_partition(timeline, [F.col(name) for name in _SELLER_TIME_KEY]),
        ["seller_id"],
        "time",
        _HISTORY_METRICS,
    )
    purchases = sales.select(*_ORDER_SELLER_KEY, F.col(PURCHASED).alias("time"))
    features = lookup(
        purchases, history.where("orders > 0"), _SELLER_TIME_KEY, "inner"
    ).selectExpr(
        *_ORDER_SELLER_KEY,
        "time AS purchased_at",
        *[
            f"{name}_before AS n_{name}"
            for name in ("orders", "delivered", "late", "reviews")
        ],
        "try_divide(scores_before, reviews_before) AS mean_score",
    )
    return store_result(features, output, "seller_history")
