"""Mergeable partial aggregates for two-stage aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.functions.names import columns

N_PARTS = 256


def partial_aggregate(
    df: DataFrame, group_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute at most ``N_PARTS`` partial aggregates per group, for the caller to merge.

    A large table is scanned by so many tasks that merging even one sketch from each would overload a single task.
    """
    bucketed_df = df.withColumn("__part", F.spark_partition_id() % N_PARTS)
    return bucketed_df.groupBy(*columns(group_cols), "__part").agg(*aggs).drop("__part")


def partial_moments(value: Column) -> list[Column]:
    """Return the partial aggregate expressions required by :func:`merge_moments`."""
    return [
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count(value)).alias("squared_deviations"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def merge_moments(
    partials: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge each group's partials into ``extra_aggs``, then ``count``, ``mean``, sample ``std``, ``min`` and ``max``.

    Adding squared deviations within and between partials avoids the catastrophic cancellation of raw sums of squares.
    """
    group_window = Window.partitionBy(*columns(group_cols))
    overall_mean = F.try_divide(
        F.expr("sum(count * mean)").over(group_window),
        F.sum("count").over(group_window),
    )
    n_values = F.sum("count")
    squared_deviations = F.sum(
        F.expr("squared_deviations + count * pow(mean - __mean, 2)")
    )
    return (
        partials.withColumn("__mean", overall_mean)
        .groupBy(*columns(group_cols))
        .agg(
            *extra_aggs,
            n_values.alias("count"),
            F.max("__mean").alias("mean"),
            F.when(n_values > 1, F.sqrt(squared_deviations / (n_values - 1))).alias(
                "std"
            ),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    )
