"""Suggested coordinate and state corrections, inferred from the geolocation data. Source tables are not modified."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.geo import great_circle_km
from tidymart.functions.names import ROW_NO
from tidymart.operators.joins import lookup, materialize_if_large
from tidymart.plans.locations.cities import load_addresses
from tidymart.plans.locations.zip_prefixes import (
    median_locations,
    most_frequent_name,
    with_short_names,
)
from tidymart.sources.tables import load


def repair_coordinates(
    spark: SparkSession, data_dir: str, radius_km: float = 1500.0
) -> DataFrame:
    """Return locations more than ``radius_km`` from their state's median point, with the likely ``fault`` and repair.

    If flipping signs or swapping the axes moves a point inside the radius, the nearest such candidate is its
    repair. Otherwise the repair is null, and the fault is ``zero`` for the placeholder (0, 0) or else ``unexplained``.
    """
    geolocation = load(spark, data_dir, "geolocation")
    centers = median_locations(geolocation, "state").select(
        "state", F.struct("lat", "lng").alias("center")
    )
    rows = lookup(
        with_short_names(geolocation), materialize_if_large(centers), "state", "inner"
    )

    def build_candidate(fault: str, lat: Column, lng: Column) -> Column:
        distance_km = great_circle_km(
            lat, lng, F.col("center.lat"), F.col("center.lng")
        )
        return F.struct(
            distance_km.alias("km"),
            F.lit(fault).alias("fault"),
            lat.alias("lat"),
            lng.alias("lng"),
        )

    lat, lng = F.col("lat"), F.col("lng")
    corrections = {
        "lat_sign": (-lat, lng),
        "lng_sign": (lat, -lng),
        "both_signs": (-lat, -lng),
        "swapped": (lng, lat),
    }
    nearest = F.least(
        *[build_candidate(fault, *point) for fault, point in corrections.items()]
    )
    outliers = rows.where(build_candidate("none", lat, lng)["km"] > radius_km)
    return outliers.withColumn(
        "repair", F.when(nearest["km"] <= radius_km, nearest)
    ).select(
        ROW_NO,
        "lat",
        "lng",
        F.coalesce(
            "repair.fault",
            F.when((lat == 0) & (lng == 0), "zero").otherwise("unexplained"),
        ).alias("fault"),
        F.col("repair.lat").alias("repaired_lat"),
        F.col("repair.lng").alias("repaired_lng"),
    )


def repair_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and seller rows whose state is null or differs from their zip prefix's mode, ``usual_state``."""
    prefix_states = most_frequent_name(
        load(spark, data_dir, "geolocation"), "state"
    ).where("state IS NOT NULL")
    prefix_states = materialize_if_large(
        prefix_states.selectExpr("zip_prefix", "state AS usual_state")
    )
    addresses = load_addresses(spark, data_dir, ["shop_customers", "sellers"]).drop(
        "city"
    )
    return lookup(addresses, prefix_states, "zip_prefix", "inner").where(
        "state IS DISTINCT FROM usual_state"
    )
