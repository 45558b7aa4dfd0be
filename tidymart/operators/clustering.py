"""k-means that converges to exactly ``k`` non-empty clusters, given at least ``k`` distinct points."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import column, columns, quote_identifier

SEED = 7
CONVERGENCE_TOLERANCE = 0.005
"""Centers have converged when another update would reduce the sum of squared distances by at most this fraction."""

Center = tuple[float, ...]


def nearest_center(features: Sequence[str], centers: Sequence[Center]) -> Column:
    """Return a struct of the nearest center's ``squared_distance`` and index ``cluster_id``, the lowest on ties."""
    if not centers:
        return F.lit(None).cast("struct<squared_distance: double, cluster_id: int>")
    candidates = []
    for index, center in enumerate(centers):
        deltas = [
            f"({quote_identifier(name)} - {value!r}D)"
            for name, value in zip(features, center, strict=True)
        ]
        squared_distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
        candidates.append(
            f"struct({squared_distance} AS squared_distance, {index} AS cluster_id)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def cluster_summary(
    points: DataFrame, features: Sequence[str], centers: Sequence[Center]
) -> DataFrame:
    """Compute ``n_points``, ``sum_squares`` about the center, and ``mean`` for each non-empty ``cluster_id``."""
    return (
        points.withColumn("__nearest", nearest_center(features, centers))
        .groupBy("__nearest.cluster_id")
        .agg(
            F.count("*").alias("n_points"),
            F.sum("__nearest.squared_distance").alias("sum_squares"),
            F.array(*[F.avg(column(name)) for name in features]).alias("mean"),
        )
    )


def _farthest_points(
    points: DataFrame, features: Sequence[str], centers: Sequence[Center], n: int
) -> list[Center]:
    distance = nearest_center(features, centers)["squared_distance"]
    return [
        tuple(row)
        for row in points.distinct()
        .orderBy(distance.desc(), *columns(features))
        .take(n)
    ]


def _run_lloyd_iterations(
    points: DataFrame, features: Sequence[str], centers: list[Center], k: int
) -> list[Center]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters with the points farthest from any center."""
    previous_cost = math.inf
    while True:
        centers = sorted(centers)
        clusters = cluster_summary(points, features, centers).collect()
        if len(clusters) < k:
            centers = [centers[cluster.cluster_id] for cluster in clusters]
            centers += _farthest_points(points, features, centers, k - len(centers))
            continue
        cost = sum(cluster.sum_squares for cluster in clusters)
        gain = sum(
            cluster.n_points * math.dist(cluster.mean, centers[cluster.cluster_id]) ** 2
            for cluster in clusters
        )
        if gain <= CONVERGENCE_TOLERANCE * cost or cost >= previous_cost:
            return centers
        previous_cost = cost
        centers = [tuple(cluster.mean) for cluster in clusters]


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int) -> list[Center]:
    """Fit k-means on all rows and return ``k`` sorted centers, or the distinct points if there are at most ``k``.

    Features must be doubles with no missing values. The input is scanned repeatedly, so materialize it first.
    """
    points = df.select(*columns(features))
    # Check the approximate count first to avoid the shuffle of distinct() on a large table.
    is_low_cardinality = (
        points.agg(F.approx_count_distinct(F.struct("*"))).first()[0] <= 4 * k
    )
    if (
        is_low_cardinality
        and len(distinct_points := points.distinct().take(k + 1)) <= k
    ):
        return sorted(tuple(point) for point in distinct_points)
    vectors = points.select(array_to_vector(F.array("*")).alias("features"))
    model = KMeans(k=k, seed=SEED, initSteps=3, maxIter=10).fit(vectors)
    return _run_lloyd_iterations(
        points,
        features,
        [tuple(center.tolist()) for center in model.clusterCenters()],
        k,
    )
