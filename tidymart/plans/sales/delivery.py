"""Reports on delivery times, freight cost by distance and review scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.geo import great_circle_km
from tidymart.layouts import DELIVERED, ESTIMATED, PURCHASED
from tidymart.operators.distributions import summarize
from tidymart.operators.duplicates import total
from tidymart.operators.joins import lookup
from tidymart.operators.missing import require_values
from tidymart.plans.locations.zip_prefixes import median_locations
from tidymart.plans.marketplace import Marketplace, delay_days, delivery_days
from tidymart.sources.parquet import materialize

LOW_SCORE_BELOW = 3
DISTANCE_BAND_KM = 100


def score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and review scores by delivery delay, in days past the estimated date."""
    market = Marketplace(spark, data_dir)
    orders = market.orders(DELIVERED, ESTIMATED).select(
        "order_id", delay_days().alias("delay_days")
    )
    return (
        require_values(orders, ["delay_days"])
        .join(market.review_scores(), "order_id", "left")
        .groupBy("delay_days")
        .agg(
            F.count("*").alias("n_orders"),
            F.count("review_score").alias("n_reviewed"),
            F.count_if(F.col("review_score") < LOW_SCORE_BELOW).alias("n_low"),
            F.avg("review_score").alias("mean_score"),
        )
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's distinct items, revenue, orders, late orders and mean score. Orders count once per seller."""
    market = Marketplace(spark, data_dir)
    sales = (
        require_values(market.distinct("order_items"), ["seller_id"])
        .groupBy("seller_id", "order_id")
        .agg(F.count("*").alias("n_items"), F.sum("price").alias("revenue"))
    )
    delays = market.orders(DELIVERED, ESTIMATED).select(
        "order_id", delay_days().alias("delay_days")
    )
    order_metrics = delays.join(market.review_scores(), "order_id", "full")
    return (
        lookup(sales, order_metrics, "order_id", keys_like=market.table("order_items"))
        .groupBy("seller_id")
        .agg(
            F.sum("n_items").alias("n_items"),
            total("revenue").alias("revenue"),
            F.count("order_id").alias("n_orders"),
            F.count_if(F.col("delay_days") > 0).alias("n_late"),
            F.avg("review_score").alias("mean_score"),
        )
    )


def delivery_time_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of delivery days per seller and customer state pair."""
    market = Marketplace(spark, data_dir)
    route_keys = ["seller_state", "customer_state"]
    items = market.table("order_items")
    order_sellers = items.select("order_id", "seller_id").distinct()
    origins = lookup(
        order_sellers,
        market.sellers("seller_state"),
        "seller_id",
        "inner",
        keys_like=items,
    )
    origins = origins.select("order_id", "seller_state").distinct()

    orders = market.orders("customer_id", PURCHASED, DELIVERED)
    orders = orders.select(
        "order_id", "customer_id", delivery_days().alias("value")
    ).where("value >= 0")
    shipments = lookup(
        origins,
        market.with_customer(orders, "customer_state"),
        "order_id",
        "inner",
        keys_like=items,
    )
    durations = materialize(
        require_values(shipments, route_keys).select(*route_keys, "value")
    )
    summary = summarize(durations, route_keys, {"median_days": 0.5, "p90_days": 0.9})
    return summary.selectExpr(
        *route_keys, "count AS n_orders", "mean AS mean_days", "median_days", "p90_days"
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean distance and freight of distinct order items per 100 km band of seller-to-customer distance."""
    market = Marketplace(spark, data_dir)
    seller_zip = "seller_zip_code_prefix"
    customer_zip = "customer_zip_code_prefix"
    medians = median_locations(market.table("geolocation")).select(
        "zip_prefix", F.struct("lat", "lng").alias("place")
    )
    zip_coords = materialize(medians)
    sellers = lookup(
        market.sellers(seller_zip),
        zip_coords.toDF(seller_zip, "start"),
        seller_zip,
        "inner",
    )
    customers = market.customers(customer_zip)
    customers = lookup(
        customers, zip_coords.toDF(customer_zip, "end"), customer_zip, "inner"
    ).drop(customer_zip)
    orders = market.orders("customer_id")
    orders = lookup(
        orders, customers, "customer_id", "inner", keys_like=market.table("shop_orders")
    )

    all_items = market.table("order_items")
    items = require_values(market.distinct("order_items"), ["freight_value"])
    items = lookup(
        items,
        sellers.select("seller_id", "start"),
        "seller_id",
        "inner",
        keys_like=all_items,
    )
    items = lookup(
        items,
        orders.select("order_id", "end"),
        "order_id",
        "inner",
        keys_like=all_items,
    )
    distance_km = great_circle_km(
        F.col("start.lat"), F.col("start.lng"), F.col("end.lat"), F.col("end.lng")
    )
    band = (F.floor(F.col("km") / DISTANCE_BAND_KM) * DISTANCE_BAND_KM).cast("int")
    return (
        items.withColumn("km", distance_km)
        .groupBy(band.alias("from_km"))
        .agg(
            F.count("*").alias("n_items"),
            F.avg("km").alias("mean_km"),
            F.avg("freight_value").alias("mean_freight"),
        )
    )
