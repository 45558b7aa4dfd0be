"""Exact quantiles, moments and distribution comparisons for groups of any size.

The operators take long-format input: grouping columns and a numeric ``value``. Spark's ``percentile`` holds
all distinct values of a group in one task. These operators instead count each distinct value first, then rank
the counts one range partition (slice) at a time.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import columns
from tidymart.operators.frames import collect_to_local_df
from tidymart.operators.joins import fits_broadcast, join_on, lookup
from tidymart.operators.missing import require_values
from tidymart.operators.ordering import range_partition, running_totals
from tidymart.operators.partials import (
    partial_aggregate,
    merge_moments,
    partial_moments,
)
from tidymart.sources.parquet import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("count", "mean", "std", "min", *QUARTILES, "max")

# A sketch of this size is exact for smaller groups. For larger ones, a quantile's rank has a standard error of
# about 0.05% of the group size. A bracket extends ten standard errors to either side.
SKETCH_SIZE = 2048
BRACKET = 0.005


def cumulative_value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    counts: Mapping[str, Column],
    slices_where: Column | None = None,
) -> DataFrame:
    """Compute each aggregate ``n`` in ``counts``, with ``n_before`` and ``n_total``, per group and non-missing value."""
    keys = columns([*group_cols, "value"])
    value_counts = (
        require_values(df, ["value"])
        .groupBy(*keys)
        .agg(*[n.alias(name) for name, n in counts.items()])
    )
    return running_totals(
        range_partition(value_counts, keys),
        group_cols,
        "value",
        list(counts),
        slices_where,
    )


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.col("n_before"), F.expr("n_before + n - 1"))


def _interpolate_at(position: Column) -> Column:
    low, high = (
        F.max(F.when(_contains_rank(rank), F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    return F.when(low == high, low).otherwise(low + F.max(position % 1) * (high - low))


def quantiles(
    df: DataFrame, group_cols: Sequence[str], probs: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``count`` and its quantiles at ``probs``, interpolated at sorted position (n-1)q.

    Only slices containing a requested position are ranked. Groups with only missing values are omitted.
    """
    positions = {name: (F.col("n_total") - 1) * prob for name, prob in probs.items()}
    in_slice = reduce(
        or_,
        [
            _contains_rank(F.floor(pos)) | _contains_rank(F.ceil(pos))
            for pos in positions.values()
        ],
    )
    ranked = cumulative_value_counts(
        df, group_cols, {"n": F.count("*")}, slices_where=in_slice
    )
    return ranked.groupBy(*columns(group_cols)).agg(
        F.max("n_total").alias("count"),
        *[_interpolate_at(pos).alias(name) for name, pos in positions.items()]
    )


def _moments_and_approx_quantiles(
    valid_df: DataFrame, group_cols: Sequence[str], probs: list[float]
) -> DataFrame:
    """Compute each group's moments and, for large groups, the approximate quantiles at ``probs`` as ``cuts``.

    Avoids ``percentile_approx`` because merging its sketches takes time quadratic in the number of tasks.
    """
    sketch = F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    partials = partial_aggregate(
        valid_df, group_cols, *partial_moments(F.col("value")), sketch
    )
    estimates = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE), F.lit(probs)
    )
    return merge_moments(
        partials,
        group_cols,
        F.when(F.sum("count") > SKETCH_SIZE, estimates).alias("cuts"),
    ).drop("count")


def _collapse_outside_brackets(brackets: Sequence[tuple[Column, Column]]) -> Column:
    """Keep values inside the ascending ``brackets`` and replace all others with one placeholder per gap.

    The mapping preserves order, so values inside a bracket keep both their value and their rank.
    """
    value = F.col("value")
    between = [
        F.when(
            (value > end) & (value < start), F.nanvl(end / 2 + start / 2, F.lit(0.0))
        )
        for (_, end), (start, _) in pairwise(brackets)
    ]
    below = F.when(value < brackets[0][0], F.col("min"))
    above = F.when(value > brackets[-1][1], F.col("max"))
    return F.coalesce(below, *between, above, value)


def summarize(
    df: DataFrame, group_cols: Sequence[str], probs: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute each group's ``count``, ``mean``, sample ``std``, ``min``, exact quantiles at ``probs`` and ``max``.

    Scans the input twice but shuffles very little, which suits a small number of large groups. The first pass
    computes the moments and a sketch that gives a narrow bracket around each quantile. The second pass collapses
    values outside the brackets into a few placeholders before counting and ranking. A quantile inside its bracket
    cannot be a placeholder, so it is exact. If one falls outside, its group falls back to a full ranking.
    """
    valid_df = require_values(df, ["value"])
    names = sorted(probs, key=probs.get)
    bracket_probs = [
        min(max(probs[name] + margin, 0.0), 1.0)
        for name in names
        for margin in (-BRACKET, BRACKET)
    ]
    brackets = {
        name: (F.col("cuts")[2 * index], F.col("cuts")[2 * index + 1])
        for index, name in enumerate(names)
    }
    group_stats = materialize(
        _moments_and_approx_quantiles(valid_df, group_cols, bracket_probs)
    )

    def join_group_stats(quantiles_df: DataFrame) -> DataFrame:
        return lookup(
            quantiles_df,
            group_stats,
            group_cols,
            "inner",
            nulls_match=True,
            keys_like=group_stats,
        )

    joined = lookup(valid_df, group_stats, group_cols, "inner", nulls_match=True)
    exact = quantiles(
        joined.withColumn("value", _collapse_outside_brackets(list(brackets.values()))),
        group_cols,
        probs,
    )
    outside_bracket = reduce(
        or_, [~F.isnan(name) & ~F.col(name).between(*brackets[name]) for name in probs]
    )
    summary = join_group_stats(exact).withColumn(
        "missed", outside_bracket.eqNullSafe(True)
    )
    summary = (
        collect_to_local_df(summary)
        if fits_broadcast(group_stats)
        else materialize(summary)
    )
    if not summary.where("missed").isEmpty():
        fallback_df = lookup(
            valid_df, summary.where("missed"), group_cols, "left_semi", nulls_match=True
        )
        recomputed = join_group_stats(quantiles(fallback_df, group_cols, probs))
        summary = summary.where("NOT missed").drop("missed").unionByName(recomputed)
    return summary.select(
        *columns(group_cols), "count", "mean", "std", "min", *probs, "max"
    )


def compare_distributions(
    before: DataFrame, after: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's counts and means in both inputs, and their Kolmogorov-Smirnov distance as ``max_gap``."""
    df = before.withColumn("is_old", F.lit(True)).unionByName(
        after.withColumn("is_old", F.lit(False))
    )
    ranked = cumulative_value_counts(
        df,
        group_cols,
        {"old": F.count_if("is_old"), "new": F.count_if(~F.col("is_old"))},
    )
    cdf_diff = F.expr(
        "try_divide(old_before + old, old_total) - try_divide(new_before + new, new_total)"
    )
    return ranked.groupBy(*columns(group_cols)).agg(
        F.sum("old").alias("n_before"),
        F.sum("new").alias("n_after"),
        F.expr("try_divide(sum(old * value), sum(old))").alias("mean_before"),
        F.expr("try_divide(sum(new * value), sum(new))").alias("mean_after"),
        F.max(F.abs(cdf_diff)).alias("max_gap"),
    )


def histograms(df: DataFrame, group_cols: Sequence[str], n_bins: int = 20) -> DataFrame:
    """Compute ``n_rows``, ``min_value`` and ``max_value`` per group and equal-width ``bin``, including empty bins."""
    valid_df = require_values(df, ["value"])
    ranges = materialize(
        valid_df.groupBy(*group_cols).agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    bin_index = F.floor(F.expr("try_divide(value - low, high - low)") * n_bins)
    bin_stats = (
        lookup(valid_df, ranges, group_cols, "inner", nulls_match=True)
        .groupBy(
            *group_cols,
            F.least(F.coalesce(bin_index, F.lit(0)), F.lit(n_bins - 1))
            .cast("int")
            .alias("bin")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    all_bins = ranges.select(
        *group_cols, F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin")
    )
    return join_on(
        all_bins, bin_stats, [*group_cols, "bin"], "left", nulls_match=True
    ).fillna(0, ["n_rows"])
