"""Approximate statistics stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from tidymart.definitions import with_shared_views
from tidymart.layouts import RECORD_FOREIGN_KEYS
from tidymart.operators import sketches
from tidymart.plans.profiling import estimates


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def values(data_dir):
    """Return each column's non-missing values as strings, keyed by (table, column)."""
    query = """SELECT table_name, column_name, coalesce(list(text) FILTER (text IS NOT NULL), [])
                   FROM data_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL"""
    return {
        (table, column): texts
        for table, column, texts in run_sql(with_shared_views(query), data_dir)[1]
    }


def test_quartiles(spark, data_dir, values):
    rows = estimates.approx_quartiles(spark, data_dir).collect()
    assert len(rows) == 19
    for table, column, count, min_value, *quartiles, max_value in rows:
        numbers = np.array(values[table, column], dtype=float)
        assert (count, min_value, max_value) == (
            len(numbers),
            min(numbers, default=None),
            max(numbers, default=None),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (estimate is None) == (count == 0)
            if count:
                assert (numbers < estimate).sum() <= (quantile + 0.001) * count + 1
                assert (numbers <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_distinct_values(spark, data_dir, values):
    rows = estimates.approx_distinct_values(spark, data_dir).collect()
    assert len(rows) == len(values)
    for table, column, n_present, n_distinct in rows:
        assert n_distinct <= n_present == len(values[table, column])
        assert n_distinct == pytest.approx(
            len(set(values[table, column])), rel=0.05, abs=2
        )


def test_duplicate_rows(spark, data_dir):
    _, counts = run_sql(
        with_shared_views("SELECT table_name, n_rows, n_first FROM table_counts"),
        data_dir,
    )
    actual = {
        row.table_name: row
        for row in estimates.approx_duplicate_rows(spark, data_dir).collect()
    }
    for table, n_rows, n_distinct in counts:
        assert (
            actual[table].n_distinct + actual[table].n_duplicates
            == actual[table].n_rows
            == n_rows
        )
        assert actual[table].n_distinct == pytest.approx(n_distinct, rel=0.01, abs=2)


def test_frequent_keys(spark, data_dir, values):
    rows = estimates.approx_frequent_keys(spark, data_dir).collect()
    for table, columns in estimates.JOIN_COLUMNS.items():
        for column in columns:
            n_present, counts = len(values[table, column]), Counter(
                values[table, column]
            )
            actual = {row.value: row for row in rows if row.column_name == column}
            assert {
                value for value, n in counts.items() if n > 0.01 * n_present
            } <= set(actual)
            for value, row in actual.items():
                assert row.n_present == n_present and counts[value] >= 0.005 * n_present
                assert row.n_rows == pytest.approx(counts[value], abs=0.005 * n_present)


def test_key_overlap(spark, data_dir, values):
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_key_overlap(spark, data_dir).collect()
    }
    assert len(actual) == len(RECORD_FOREIGN_KEYS)
    for fk in RECORD_FOREIGN_KEYS:
        child_keys = set(values[fk.child, fk.child_column])
        parent_keys = set(values[fk.parent, fk.parent_column])
        exact = (len(child_keys), len(parent_keys), len(child_keys & parent_keys))
        assert actual[fk.child, fk.parent] == pytest.approx(
            exact, abs=max(0.05 * len(child_keys | parent_keys), 2)
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    df = spark.range(1_500_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert sketches.estimate_duplicates(df).first().n_distinct == pytest.approx(
        1_000_001, rel=0.01
    )
    assert sketches.estimate_distinct_values(df).first().n_distinct == pytest.approx(
        1_000_001, rel=0.05
    )
    [heavy_hitter] = sketches.estimate_frequent_values(df, ["key"]).collect()
    assert (heavy_hitter.value, heavy_hitter.n_rows) == (
        "-1",
        pytest.approx(500_000, abs=7500),
    )


def test_rows_differing_only_in_null_position_are_distinct(frame):
    assert sketches.estimate_duplicates(
        frame("a string, b string", [("x", None), (None, "x")])
    ).first() == (2, 2, 0)
