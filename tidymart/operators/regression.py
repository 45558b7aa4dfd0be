"""Ordinary least squares (OLS) regression computed from a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import column
from tidymart.operators.frames import create_small_df
from tidymart.operators.missing import require_values

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
DEPENDENCE_TOLERANCE = 1e-11


def _slopes(covariance: np.ndarray) -> np.ndarray | None:
    """Regress the last variable on the others and return the slopes, or ``None`` if they are not unique."""
    std_devs = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlation)[0] < DEPENDENCE_TOLERANCE:
        return None
    return np.linalg.solve(correlation, covariance[:-1, -1] / std_devs) / std_devs


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Fit an OLS model and return ``coefficient``, ``n_rows`` and ``r_squared`` for each ``term``.

    Rows with a missing target or feature are excluded.
    If the fit is not unique, coefficients and ``r_squared`` are null; MLlib would return one of the many solutions.
    Spark aggregates the data to means and covariances, so the linear system has only one row per feature.
    """
    variables = [column(name).cast("double") for name in (*features, target)]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    moments = require_values(df, [*features, target]).agg(
        F.count("*"),
        F.array(*[F.min(variable) < F.max(variable) for variable in variables]),
        F.array(*[F.avg(variable) for variable in variables]),
        F.array(*[F.covar_pop(variables[i], variables[j]) for i, j in index_pairs]),
    )
    n_rows, has_variance, means, covariances = moments.first()

    coefficients, r_squared = [None] * len(variables), None
    if all(has_variance[:-1]):
        covariance = np.empty((len(variables), len(variables)))
        for (i, j), value in zip(index_pairs, covariances, strict=True):
            covariance[i, j] = covariance[j, i] = value
        if (slopes := _slopes(covariance)) is not None:
            coefficients = [means[-1] - slopes @ means[:-1], *slopes]
            r_squared = (
                slopes @ covariance[:-1, -1] / covariance[-1, -1]
                if has_variance[-1]
                else None
            )
    terms = zip(["intercept", *features], coefficients, strict=True)
    return create_small_df(
        df.sparkSession,
        [(term, coefficient, n_rows, r_squared) for term, coefficient in terms],
        "term string, coefficient double, n_rows bigint, r_squared double",
    )
