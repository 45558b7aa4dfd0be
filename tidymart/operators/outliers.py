"""Per-group outlier detection. Input is in long format, with a group column and a ``value`` column."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidymart.operators.distributions import summarize
from tidymart.operators.frames import create_small_df
from tidymart.operators.joins import lookup, materialize_if_large
from tidymart.operators.missing import require_values
from tidymart.sources.parquet import materialize

IQR_MULTIPLIER = 1.5
# Prevents rounding errors in the interpolated quartiles from flagging a value exactly on a Tukey fence.
FENCE_TOLERANCE = 1e-6


def find_iqr_outliers(values_df: DataFrame, group_col: str) -> DataFrame:
    """Return rows more than 1.5 IQR below their group's ``p25`` or above its ``p75``, labeled by ``side``."""
    valid_df = materialize(require_values(values_df, [group_col, "value"]))
    quartiles = materialize_if_large(
        summarize(valid_df, [group_col], {"p25": 0.25, "p75": 0.75}).select(
            group_col, "p25", "p75"
        )
    )
    value = F.col("value")
    p25 = F.col("p25")
    p75 = F.col("p75")
    margin = IQR_MULTIPLIER * (p75 - p25) + FENCE_TOLERANCE
    side = F.when(value < p25 - margin, "low").when(value > p75 + margin, "high")
    return (
        lookup(valid_df, quartiles, group_col, "inner")
        .withColumn("side", side)
        .where("side IS NOT NULL")
    )


@dataclass
class _SigmaClipState:
    """Sigma-clipping state for one column: the current clipping bounds and the statistics of the inliers."""

    low: float = -math.inf
    high: float = math.inf
    center: float = 0.0
    n_values: int = 0
    n_cuts: int = 0
    kept: tuple = (0, None, None, None, None)

    def advance(self, sums: Row, n_sigma: float) -> bool:
        """Update the state from the inlier sums about ``center`` and return whether another iteration is needed."""
        self.n_values = max(self.n_values, sums.n)
        if sums.min == sums.max:
            self.kept = (
                sums.n,
                sums.min,
                0.0 if sums.n > 1 else None,
                sums.min,
                sums.max,
            )
            return False
        mean = self.center + sums.first / sums.n
        squared_deviations = sums.second - sums.first**2 / sums.n
        center_changed, self.center = mean != self.center, mean
        if center_changed and squared_deviations < 1e-4 * sums.second:
            # The sums were centered too far from the mean for an accurate standard deviation; recompute them.
            return True
        std = math.sqrt(max(squared_deviations, 0.0) / (sums.n - 1))
        self.kept = (sums.n, mean, std, sums.min, sums.max)
        self.low, self.high = max(sums.min, mean - n_sigma * std), min(
            sums.max, mean + n_sigma * std
        )
        has_outliers = self.low > sums.min or self.high < sums.max
        self.n_cuts += has_outliers
        return has_outliers


def _collect_inlier_sums(
    counts: DataFrame, states: dict[str, _SigmaClipState]
) -> list[Row]:
    def get_state_field(field: str) -> Column:
        values = F.lit([getattr(state, field) for state in states.values()])
        return F.try_element_at(
            F.map_from_arrays(F.lit(list(states)), values), "column_name"
        )

    deviation = F.col("value") - get_state_field("center")
    return (
        counts.where(
            F.col("value").between(get_state_field("low"), get_state_field("high"))
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * deviation).alias("first"),
            F.sum(F.col("n") * deviation * deviation).alias("second"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .collect()
    )


def sigma_clip(
    values_df: DataFrame, cols: list[str], n_sigma: float = 3.0
) -> DataFrame:
    """Sigma-clip each ``column_name`` at ``n_sigma`` standard deviations until convergence and summarize the inliers.

    The table is scanned once to count each distinct value. The inliers always form a contiguous range, so each
    iteration is one small aggregation over those counts, shared by all columns that have not yet converged.
    """
    counts = (
        require_values(values_df, ["value"])
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    counts = materialize(counts)
    states = unconverged = {name: _SigmaClipState() for name in cols}
    while unconverged:
        sums = {
            row.column_name: row for row in _collect_inlier_sums(counts, unconverged)
        }
        unconverged = {
            name: states[name]
            for name in sums
            if states[name].advance(sums[name], n_sigma)
        }
    return create_small_df(
        values_df.sparkSession,
        [
            (name, state.n_values, state.n_cuts, *state.kept)
            for name, state in states.items()
        ],
        "column_name string, n_values bigint, n_rounds int, n_kept bigint, "
        "mean double, std double, min double, max double",
    )
