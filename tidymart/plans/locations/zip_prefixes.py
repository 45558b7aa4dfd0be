"""Representative coordinates per zip prefix, and clustering of locations into regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.operators.clustering import cluster_summary, fit_kmeans
from tidymart.operators.distributions import quantiles
from tidymart.operators.duplicates import total
from tidymart.operators.geometric_median import geometric_medians
from tidymart.operators.missing import drop_incomplete, require_values
from tidymart.operators.profile import most_frequent
from tidymart.sources.parquet import materialize
from tidymart.sources.tables import load, store_result

_SHORT_NAMES = {
    "geolocation_zip_code_prefix": "zip_prefix",
    "geolocation_lat": "lat",
    "geolocation_lng": "lng",
    "geolocation_city": "city",
    "geolocation_state": "state",
}


def with_short_names(geolocation: DataFrame) -> DataFrame:
    """Rename the geolocation columns to ``zip_prefix``, ``lat``, ``lng``, ``city`` and ``state``."""
    return geolocation.withColumnsRenamed(_SHORT_NAMES)


def _distinct_points(geolocation: DataFrame, *group_cols: str) -> DataFrame:
    return drop_incomplete(
        with_short_names(geolocation).select(*group_cols, "lat", "lng")
    ).distinct()


def median_locations(geolocation: DataFrame, by: str = "zip_prefix") -> DataFrame:
    """Return ``n_points`` and the exact median ``lat`` and ``lng`` of the distinct points per zip prefix or state."""
    axes = ["lat", "lng"]
    coordinates = _distinct_points(geolocation, by).select(
        by, F.posexplode(F.array(*axes)).alias("axis", "value")
    )
    medians = quantiles(coordinates, [by, "axis"], {"median": 0.5})
    return medians.groupBy(by).agg(
        F.max("count").alias("n_points"),
        *[
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(name)
            for axis, name in enumerate(axes)
        ],
    )


def most_frequent_name(geolocation: DataFrame, col_name: str) -> DataFrame:
    """Return ``n_rows`` and the mode of ``city`` or ``state`` per ``zip_prefix``. Both share their first shuffle."""
    rows = require_values(with_short_names(geolocation), ["zip_prefix"])
    spellings = rows.groupBy("zip_prefix", "city", "state").count()
    counts = spellings.groupBy("zip_prefix", col_name).agg(F.sum("count").alias("n"))
    return counts.groupBy("zip_prefix").agg(
        total("n").alias("n_rows"), most_frequent(col_name, "n").alias(col_name)
    )


def zip_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a lookup table of each zip prefix's median location and most frequent city and state."""
    geolocation = load(spark, data_dir, "geolocation")
    prefixes = (
        most_frequent_name(geolocation, "city")
        .join(most_frequent_name(geolocation, "state").drop("n_rows"), "zip_prefix")
        .join(median_locations(geolocation), "zip_prefix", "left")
        .fillna(0, ["n_points"])
        .select("zip_prefix", "n_rows", "n_points", "lat", "lng", "city", "state")
    )
    return store_result(prefixes, output, "zip_locations")


def zip_robust_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each zip prefix's distinct points.

    The mean distance to the points is guaranteed to be within 1% of the minimum.
    """
    points = _distinct_points(load(spark, data_dir, "geolocation"), "zip_prefix").toDF(
        "zip_prefix", "x", "y"
    )
    return geometric_medians(points, "zip_prefix").withColumnsRenamed(
        {"x": "lat", "y": "lng"}
    )


def cluster_locations(
    spark: SparkSession, data_dir: str, n_regions: int = 20
) -> DataFrame:
    """Cluster the distinct points with k-means, and return each region's center, size and sum of squared distances."""
    points = materialize(_distinct_points(load(spark, data_dir, "geolocation")))
    centers = fit_kmeans(points, points.columns, n_regions)
    center = F.lit([list(center) for center in centers]).cast("array<array<double>>")[
        F.col("cluster_id")
    ]
    regions = cluster_summary(points, points.columns, centers)
    return regions.select(
        "cluster_id",
        center[0].alias("lat"),
        center[1].alias("lng"),
        "n_points",
        "sum_squares",
    )
