"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees; exactly 0 for identical points."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lng_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.sin(F.radians(lng_b - lng_a) / 2) ** 2
    )
    haversine = lat_term + lng_term
    # Clamp to [0, 1]: floating-point rounding can push the value just outside the domain of asin(sqrt(x)).
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
