"""Approximate statistics from fixed-size sketches. The data is scanned once and only the sketches are shuffled."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidymart.functions.names import column, columns, quote_identifier
from tidymart.operators.columns import data_columns, require_columns
from tidymart.operators.distributions import QUARTILES
from tidymart.operators.duplicates import total
from tidymart.operators.missing import missing_flags, nans_to_null
from tidymart.operators.partials import partial_aggregate
from tidymart.operators.profile import aggregate_per_column

# A sketch with 2**k buckets estimates distinct counts with a relative standard error of about 2**(-k/2).
COLUMN_SKETCH_LOG_SIZE = 14
ROW_SKETCH_LOG_SIZE = 19
# This size keeps the quantile rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# The error of a frequency estimate is at most 3.5 / TRACKED_VALUES, as a fraction of all values.
TRACKED_VALUES = 10_000


def _sketch_columns(
    df: DataFrame,
    col_names: Sequence[str],
    partial_aggs: Callable[[str], list[Column]],
    final_aggs: Callable[[Column], list[Column]],
) -> DataFrame:
    """Aggregate in two stages, returning one row per column.

    ``partial_aggs`` returns a column's named partial aggregates; ``final_aggs`` receives them as a struct and merges them.
    """
    require_columns(df, col_names)
    aliases = {name: f"part_{index}" for index, name in enumerate(col_names)}
    partial_df = partial_aggregate(
        nans_to_null(df),
        [],
        *[
            F.struct(*partial_aggs(name)).alias(alias)
            for name, alias in aliases.items()
        ],
    )
    return aggregate_per_column(
        partial_df, {name: final_aggs(F.col(alias)) for name, alias in aliases.items()}
    )


def estimate_quartiles(df: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the exact ``count``, ``min`` and ``max`` of each numeric column."""

    def partial_aggs(name: str) -> list[Column]:
        value = column(name).cast("double")
        sketch = F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE).alias("sketch")
        return [
            F.count(value).alias("n"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            sketch,
        ]

    def final_aggs(partial: Column) -> list[Column]:
        count = total(partial["n"])
        sketch = F.kll_merge_agg_double(partial["sketch"], QUANTILE_SKETCH_SIZE)
        quartiles = [
            F.when(
                count > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(probability))
            ).alias(name)
            for name, probability in QUARTILES.items()
        ]
        return [
            count.alias("count"),
            F.min(partial["min"]).alias("min"),
            *quartiles,
            F.max(partial["max"]).alias("max"),
        ]

    return _sketch_columns(df, data_columns(df, NumericType), partial_aggs, final_aggs)


def estimate_distinct_values(
    df: DataFrame, log_size: int = COLUMN_SKETCH_LOG_SIZE
) -> DataFrame:
    """Compute the exact ``n_present`` and a HyperLogLog estimate of ``n_distinct`` for each column."""

    def partial_aggs(name: str) -> list[Column]:
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return [
            F.count(column(name)).alias("n"),
            F.hll_sketch_agg(hashed, log_size).alias("sketch"),
        ]

    def final_aggs(partial: Column) -> list[Column]:
        n_distinct = F.least(
            F.hll_sketch_estimate(F.hll_union_agg(partial["sketch"])),
            total(partial["n"]),
        )
        return [total(partial["n"]).alias("n_present"), n_distinct.alias("n_distinct")]

    return _sketch_columns(df, data_columns(df), partial_aggs, final_aggs)


def estimate_duplicates(df: DataFrame) -> DataFrame:
    """Compute the exact ``n_rows`` and approximate ``n_distinct`` and ``n_duplicates`` row counts."""
    # xxhash64 skips nulls, so hash the missing flags too to distinguish rows with nulls in different columns.
    hashed = nans_to_null(df).select(
        F.xxhash64(*columns(data_columns(df)), *missing_flags(df).values()).alias(
            "hash"
        )
    )
    counts = estimate_distinct_values(hashed, ROW_SKETCH_LOG_SIZE)
    return counts.selectExpr(
        "n_present AS n_rows", "n_distinct", "n_present - n_distinct AS n_duplicates"
    )


def estimate_frequent_values(
    df: DataFrame, col_names: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each ``value`` that exceeds the ``min_support`` fraction of its column's ``n_present``, and estimate ``n_rows``.

    The threshold is 25% below ``min_support`` to avoid false negatives, so slightly rarer values may also appear.
    """
    require_columns(df, col_names)
    threshold = 0.75 * min_support
    # At most 1 / threshold values can reach the threshold, and null may take one extra slot.
    max_items = int(1 / threshold) + 1
    max_tracked = max(TRACKED_VALUES, 20 * max_items)

    def build_partial_sketch(name: str) -> Column:
        sketch = F.expr(
            f"approx_top_k_accumulate(CAST({quote_identifier(name)} AS STRING), {max_tracked})"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("n"),
            sketch.alias("sketch"),
        )

    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_items})"
    )
    return (
        partial_aggregate(
            nans_to_null(df),
            [],
            F.array(*map(build_partial_sketch, col_names)).alias("parts"),
        )
        .select(F.inline("parts"))
        .groupBy("column_name")
        .agg(F.sum("n").alias("n_present"), frequent_items.alias("frequent"))
        .select(
            "column_name", F.inline("frequent").alias("value", "n_rows"), "n_present"
        )
        .where(
            F.col("value").isNotNull()
            & (F.col("n_rows") >= threshold * F.col("n_present"))
        )
        .select("column_name", "value", "n_present", "n_rows")
    )


def key_sketch(df: DataFrame, name: str) -> DataFrame:
    """Return one row with a Theta ``sketch`` of a column's distinct values, which supports set intersection."""
    partial_df = partial_aggregate(
        nans_to_null(df),
        [],
        F.theta_sketch_agg(column(name), COLUMN_SKETCH_LOG_SIZE).alias("part"),
    )
    return partial_df.agg(
        F.theta_union_agg("part", COLUMN_SKETCH_LOG_SIZE).alias("sketch")
    )
