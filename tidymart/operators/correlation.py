"""Pearson and Spearman correlation between columns with missing values."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO, column
from tidymart.operators.columns import cells, require_columns
from tidymart.operators.distributions import cumulative_value_counts
from tidymart.operators.frames import fill_missing_keys
from tidymart.operators.joins import lookup
from tidymart.operators.missing import nans_to_null
from tidymart.sources.parquet import materialize


def _with_ranks(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Add ``<variable>_ranks``: for each paired variable, the value's mean rank among rows where both are non-null."""
    flagged = df.withColumns(
        {f"has_{name}": F.col(name).isNotNull() for name in variables}
    )
    unpivoted = cells(
        flagged, variables, "double", keep=[f"has_{name}" for name in variables]
    )
    counts = cumulative_value_counts(
        unpivoted,
        ["column_name"],
        {name: F.count_if(f"has_{name}") for name in variables},
    )
    mean_ranks = F.struct(
        *[F.expr(f"{name}_before + ({name} + 1) / 2").alias(name) for name in variables]
    )
    ranks = materialize(
        counts.select("column_name", "value", mean_ranks.alias("ranks"))
    )

    ranked = df
    for name in variables:
        variable_ranks = (
            ranks.where(F.col("column_name") == name)
            .select("value", "ranks")
            .toDF(name, f"{name}_ranks")
        )
        ranked = lookup(ranked, variable_ranks, name, keys_like=df)
    return ranked


def _safe_pearson(x: str, y: str) -> Column:
    """Return Pearson's coefficient, or null for a constant column, where ``corr`` raises or returns numerical noise."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``pearson`` and ``spearman`` for each pair ``column_a`` < ``column_b`` over its ``n`` complete rows.

    Ranks are computed over the rows where neither value is missing, and ties get their mean rank. The distinct
    values are ranked once for all pairs.
    """
    require_columns(df, [ROW_NO, *names])
    variables = {f"v{index}": name for index, name in enumerate(sorted(names))}
    numeric_cols = [
        column(name).cast("double").alias(variable)
        for variable, name in variables.items()
    ]
    ranked = _with_ranks(
        materialize(nans_to_null(df.select(ROW_NO, *numeric_cols))), list(variables)
    )

    pairs = list(combinations(variables, 2))
    observations = [
        f"struct({pair_id} AS pair, {a} AS x, {b} AS y, {a}_ranks.{b} AS x_rank, {b}_ranks.{a} AS y_rank)"
        for pair_id, (a, b) in enumerate(pairs)
    ]
    coefficients = (
        ranked.selectExpr(f"inline(array({', '.join(observations)}))")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            _safe_pearson("x", "y").alias("pearson"),
            _safe_pearson("x_rank", "y_rank").alias("spearman"),
        )
    )
    named_pairs = [
        (pair_id, variables[a], variables[b]) for pair_id, (a, b) in enumerate(pairs)
    ]
    return fill_missing_keys(
        coefficients, named_pairs, "pair int, column_a string, column_b string", ["n"]
    ).drop("pair")
