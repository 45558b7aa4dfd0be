"""Geometric medians (the points minimizing mean distance) for groups of 2D points of any size.

Groups are split into shards of bounded size, and each shard is solved in memory. The mean of the shard medians
initializes Weiszfeld iterations over the full group, which run until a dual bound certifies that the center
is within tolerance of the optimum. Most groups pass the first convergence check.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.operators.frames import union_all
from tidymart.operators.joins import lookup, materialize_if_large
from tidymart.sources.parquet import materialize, materialize_step

SHARD_SIZE = 1024
SHARD_ITERATIONS = 60
# Weiszfeld steps still reduce the objective when over-relaxed by any factor below 2, and converge much faster.
OVER_RELAXATION_FACTOR = 1.6
# When points agree to eleven significant digits, an update to the center would be lost to floating-point rounding.
RESOLUTION = 1e-11


def _solve_shards(xs: Column, ys: Column, smoothing: float) -> Column:
    """Estimate the geometric median of each row's points. The UDF is nested so executors need not import it."""

    @F.arrow_udf("x double, y double")
    def solve(x_lists: pa.Array, y_lists: pa.Array) -> pa.Array:
        sizes = x_lists.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        points = x_lists.flatten().to_numpy() + 1j * y_lists.flatten().to_numpy()
        centers = np.add.reduceat(points, starts) / sizes
        for _ in range(SHARD_ITERATIONS):
            offsets = points - np.repeat(centers, sizes)
            distances = np.abs(offsets)
            epsilons = smoothing * np.add.reduceat(distances, starts) / sizes
            weights = 1 / np.maximum(
                distances, np.repeat(np.where(epsilons > 0, epsilons, 1), sizes)
            )
            neg_gradients = np.add.reduceat(weights * offsets, starts)
            if np.all(np.abs(neg_gradients) <= smoothing / 10 * sizes):
                break
            centers += (
                OVER_RELAXATION_FACTOR
                * neg_gradients
                / np.add.reduceat(weights, starts)
            )
        return pa.StructArray.from_arrays([centers.real, centers.imag], ["x", "y"])

    return solve(xs, ys)


def _initialize_centers(
    points: DataFrame, group_col: str, smoothing: float, shard_size: int
) -> DataFrame:
    shard_counts = materialize_if_large(
        points.groupBy(group_col).agg(
            F.ceil(F.count("*") / shard_size).alias("n_shards")
        )
    )
    shards = (
        lookup(points, shard_counts, group_col, "inner")
        .groupBy(group_col, F.pmod(F.xxhash64("x", "y"), "n_shards"))
        .agg(F.collect_list(F.struct("x", "y")).alias("points"))
        .withColumn(
            "center", _solve_shards(F.col("points.x"), F.col("points.y"), smoothing)
        )
    )
    distance_sum_sql = "aggregate(points, 0D, (so_far, p) -> so_far + hypot(p.x - center.x, p.y - center.y))"
    return shards.groupBy(group_col).agg(
        F.avg("center.x").alias("center_x"),
        F.avg("center.y").alias("center_y"),
        F.expr(f"sum({distance_sum_sql}) / sum(size(points))").alias("scale"),
    )


def _check_convergence(
    points: DataFrame, centers: DataFrame, group_col: str, tolerance: float
) -> DataFrame:
    """Compute each group's ``mean_distance``, convergence flag (``is_proven``) and next Weiszfeld step.

    Each point contributes a vector of norm at most 1 to the negative gradient. Centering and rescaling these
    gives vectors of norm at most 1 that sum to zero. The mean of their dot products with the offsets
    is then a lower bound on the mean distance from any center.
    """
    offsets = lookup(points, centers, group_col, "inner").withColumns(
        {"dx": F.expr("x - center_x"), "dy": F.expr("y - center_y")}
    )
    dx = F.col("dx")
    dy = F.col("dy")
    distance = F.sqrt(F.expr("dx * dx + dy * dy"))
    weight = F.try_divide(F.lit(1.0), F.greatest(distance, tolerance * F.col("scale")))
    neg_grad_x = F.avg(weight * dx)
    neg_grad_y = F.avg(weight * dy)
    unscaled_bound = (
        F.avg(weight * distance * distance)
        - neg_grad_x * F.avg(dx)
        - neg_grad_y * F.avg(dy)
    )
    lower_bound = unscaled_bound / (1 + F.hypot(neg_grad_x, neg_grad_y))
    is_degenerate = F.avg(distance) <= RESOLUTION * F.hypot("center_x", "center_y")
    return offsets.groupBy(group_col, "center_x", "center_y").agg(
        F.count("*").alias("n_points"),
        F.avg(distance).alias("mean_distance"),
        (is_degenerate | (F.avg(distance) <= (1 + tolerance) * lower_bound)).alias(
            "is_proven"
        ),
        (OVER_RELAXATION_FACTOR * F.try_divide(neg_grad_x, F.avg(weight))).alias(
            "step_x"
        ),
        (OVER_RELAXATION_FACTOR * F.try_divide(neg_grad_y, F.avg(weight))).alias(
            "step_y"
        ),
    )


def _iterate_until_converged(
    points: DataFrame, group_col: str, tolerance: float, shard_size: int
) -> DataFrame:
    points = materialize(points.select(group_col, "x", "y"))
    centers = materialize(_initialize_centers(points, group_col, tolerance, shard_size))
    iteration_results = []
    while not iteration_results or not centers.isEmpty():
        iteration_results.append(
            materialize(_check_convergence(points, centers, group_col, tolerance))
        )
        unconverged_df = iteration_results[-1].where("NOT is_proven")
        centers = unconverged_df.selectExpr(
            group_col,
            "center_x + step_x AS center_x",
            "center_y + step_y AS center_y",
            "mean_distance AS scale",
        )
    converged_df = union_all(iteration_results).where("is_proven")
    return converged_df.selectExpr(
        group_col, "n_points", "center_x AS x", "center_y AS y", "mean_distance"
    )


def geometric_medians(
    points: DataFrame,
    group_col: str,
    tolerance: float = 0.009,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``n_points``, the median ``x`` and ``y``, and ``mean_distance`` per group of distinct ``(x, y)`` points.

    For every group, ``mean_distance`` is within the relative ``tolerance`` of the optimum.
    """
    return materialize_step(
        points.sparkSession,
        lambda: _iterate_until_converged(points, group_col, tolerance, shard_size),
    )
