"""Tests for profiling reports and statistics, checked against hand-computed values, NumPy and pandas."""

import json
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import NAN, add_row_numbers
from tidymart.definitions import with_shared_views
from tidymart.operators import distributions, keys, profile
from tidymart.operators.correlation import correlations
from tidymart.operators.frames import create_small_df
from tidymart.operators.missing import normalize_missing
from tidymart.operators.outliers import sigma_clip
from tidymart.plans.profiling.columns import audit_any_schema, preview_tables
from tidymart.plans.profiling.measures import clip_amount_outliers


@pytest.fixture
def table(frame):
    rows = [
        (1.0, "a", None),
        (2.0, "b", None),
        (3.0, "a", None),
        (10.0, None, 7),
        (NAN, "b", None),
    ]
    return frame(
        "row_no int, `a.b` double, `value` string, `count` int", add_row_numbers(rows)
    )


def test_shape_and_missing_counts_exclude_row_number(table):
    assert profile.shape(table).first() == (5, 3)
    assert collect_rows(profile.list_columns(table)) == [
        (0, "a.b"),
        (1, "value"),
        (2, "count"),
    ]
    assert collect_rows(profile.table_info(table))[0] == ("a.b", 0, "double", 5, 4, 1)
    assert collect_rows(profile.missing_by_column(table)) == [
        ("a.b", 1),
        ("value", 1),
        ("count", 4),
    ]
    assert profile.missing_total(table).first() == (6,)


def test_numeric_summary_interpolates_quartiles(table):
    multi_value_stats = ("a.b", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert_same_rows(
        profile.describe_table(table),
        [multi_value_stats, ("count", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)],
    )


def test_string_summary_breaks_mode_ties_by_smallest_value(table):
    assert collect_rows(profile.describe_column(table, "value")) == [
        ("value", 4, 2, "a", 2)
    ]


def test_audit_supports_arbitrary_schema(spark, frame, tmp_path):
    ts = datetime(2018, 1, 1)
    rows = [("NA", [None], ts, {"k": 1})] * 2 + [
        ("", [], ts, {}),
        (None, None, ts, {}),
        (None, None, ts, {}),
    ]
    df = frame(
        "`a b` string, `c.d` array<float>, n_rows timestamp_ntz, tags map<string, int>",
        rows,
    )
    df.write.parquet(f"{tmp_path}/odd.parquet")
    assert collect_rows(audit_any_schema(spark, str(tmp_path), ["odd"])) == [
        ("odd", 5, 4, 4, 2, 3, 2)
    ]


def test_previews_return_first_rows_unmodified(spark, awkward_dir, empty_dir):
    head_query = """SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY row_no) - 1 AS position,
                           row_no
                    FROM records QUALIFY position < 5"""
    previews = preview_tables(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:3] for row in previews],
        run_sql(with_shared_views(head_query), awkward_dir)[1],
    )
    sellers = [
        (row.row_no, *json.loads(row.record).values())
        for row in previews
        if row.table_name == "sellers"
    ]
    assert_same_rows(
        sellers, run_sql("FROM sellers ORDER BY row_no LIMIT 5", awkward_dir)[1]
    )
    assert preview_tables(spark, empty_dir).isEmpty()


def test_quantiles_are_exact_when_groups_span_partitions(spark_at_scale):
    rng = random.Random(5)
    groups = {
        "hot": [rng.gauss(0, 9) for _ in range(3000)],
        None: [2.0] * 900 + [1.0, 3.0],
        "single": [4.0],
    }
    groups |= {
        f"small {size}": [float(rng.randrange(9)) for _ in range(size)]
        for size in range(2, 30)
    }
    rows = [(group, value) for group, values in groups.items() for value in values] + [
        ("hot", NAN),
        ("blank", None),
    ]
    quantile_levels = {"low": 0.0, "tenth": 0.1, "middle": 0.5, "high": 1.0}
    result_df = distributions.quantiles(
        create_small_df(spark_at_scale, rows, "kind string, value double"),
        ["kind"],
        quantile_levels,
    )
    probabilities = list(quantile_levels.values())
    assert_same_rows(
        result_df,
        [
            (name, len(xs), *np.quantile(xs, probabilities).tolist())
            for name, xs in groups.items()
        ],
    )


@pytest.mark.parametrize(
    "n_values", [distributions.SKETCH_SIZE, distributions.SKETCH_SIZE + 1, 300_002]
)
def test_summaries_are_exact_at_and_above_sketch_size(spark, n_values):
    exprs = {
        "rising": "id",
        "falling": "-id * id",
        "scattered": "id * 7919 % 100003",
        "two values": "id % 2",
    }
    df = spark.range(0, n_values, 1, 7).selectExpr(
        *[f"double({expr}) AS `{name}`" for name, expr in exprs.items()]
    )
    pandas_stats = df.toArrow().to_pandas().describe()
    assert_same_rows(
        profile.describe_table(df),
        [(name, n_values, *pandas_stats[name][1:]) for name in exprs],
    )


def test_falls_back_to_full_ranking_when_quantile_is_outside_sketch_bounds(
    spark, monkeypatch
):
    monkeypatch.setattr(distributions, "BRACKET", 0.0)
    summary_df = profile.describe_table(
        spark.range(100_000).withColumn("one", F.lit(1))
    )
    quartiles_df = summary_df.select("column_name", "p25", "p50", "p75")
    assert_same_rows(
        quartiles_df, [("id", 24_999.75, 49_999.5, 74_999.25), ("one", 1.0, 1.0, 1.0)]
    )


@pytest.mark.parametrize("name", ["row_no", "cost ${usd}", "__copies"])
def test_audit_includes_columns_with_reserved_or_special_names(spark, tmp_path, name):
    pd.DataFrame({name: [1, 2, None], "a.b c": ["x", "x", "x"]}).to_parquet(
        tmp_path / "things.parquet"
    )
    assert collect_rows(audit_any_schema(spark, str(tmp_path), ["things"])) == [
        ("things", 3, 2, 1, 0, 2, 2)
    ]


def test_sql_variables_are_not_substituted_in_column_names(frame):
    df = normalize_missing(frame("a string", [("NA",), ("x",)]).toDF("cost ${usd}"))
    assert collect_rows(profile.missing_by_column(df)) == [("cost ${usd}", 1)]


def test_histogram_puts_constant_in_first_bin_and_maximum_in_last(frame):
    rows = [("flat", 2.0), ("flat", 2.0), ("wide", 0.0), ("wide", 9.0), ("none", NAN)]
    df = frame("kind string, value double", rows)
    non_empty_bins = [
        ("flat", 0, 2, 2.0, 2.0),
        ("wide", 0, 1, 0.0, 0.0),
        ("wide", 1, 1, 9.0, 9.0),
    ]
    assert_same_rows(
        distributions.histograms(df, ["kind"], 2),
        [*non_empty_bins, ("flat", 1, 0, None, None)],
    )


def test_correlations_use_pairwise_complete_rows(frame):
    rng = random.Random(2)

    def sample_noisy_value(base):
        return None if rng.random() < 0.2 else float(base + rng.randrange(6)) ** 2

    rows = [[sample_noisy_value(i % 4) for _ in "abc"] for i in range(90)]
    df = frame(
        "row_no int, a double, b double, c double", add_row_numbers(rows)
    ).withColumn("flat", F.lit(0.1))
    corr_by_pair = {
        (row.column_a, row.column_b): row
        for row in correlations(df, ["flat", "c", "b", "a"]).collect()
    }
    pandas_df = pd.DataFrame(rows, columns=list("abc"))
    for a, b in ("ab", "ac", "bc"):
        assert corr_by_pair[a, b].pearson == pytest.approx(pandas_df.corr().at[a, b])
        assert corr_by_pair[a, b].spearman == pytest.approx(
            pandas_df.corr("spearman").at[a, b]
        )
    assert corr_by_pair["a", "flat"][2:] == (pandas_df["a"].count(), None, None)


def reference_iterative_clip(name, values):
    inliers = np.array(values, dtype=float)
    n_iterations = 0
    while (
        len(inliers) > 1
        and (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    if not len(inliers):
        return name, 0, 0, 0, None, None, None, None
    std = float(inliers.std(ddof=1)) if len(inliers) > 1 else None
    return (
        name,
        len(values),
        n_iterations,
        len(inliers),
        float(inliers.mean()),
        std,
        float(inliers.min()),
        float(inliers.max()),
    )


def test_sigma_clip_converges_and_is_numerically_stable(frame):
    samples = {
        "cascade": [0.0, 1.0] * 40 + [9.0**power for power in range(1, 14)],
        "shifted": [1e9 + i / 4 for i in range(40)] + [1e15],
        "constant": [0.1] * 30 + [-50.0],
        "single": [3.0],
        "nothing": [],
    }
    df = frame(
        "column_name string, value double",
        [(name, x) for name, xs in samples.items() for x in [*xs, NAN]],
    )
    assert_same_rows(
        sigma_clip(df, list(samples)),
        [reference_iterative_clip(*item) for item in samples.items()],
    )


def test_clip_amount_outliers_matches_numpy_reference(spark, sample_dir):
    amounts_query = """SELECT column_name, list(number) FROM cells
                 WHERE column_name IN ('price', 'freight_value', 'payment_value') AND number IS NOT NULL GROUP BY ALL"""
    expected = [
        reference_iterative_clip(*row)
        for row in run_sql(with_shared_views(amounts_query), sample_dir)[1]
    ]
    assert_same_rows(clip_amount_outliers(spark, sample_dir), expected)


def test_finds_join_keys_when_column_count_exceeds_bitmask_width(spark):
    wide_df = spark.range(4).select(
        *[(F.col("id") + 10 * index).alias(f"c{index}") for index in range(70)]
    )
    narrow_df = spark.range(630, 638).select(
        "id", F.col("id").cast("string").alias("text")
    )
    assert_same_rows(
        keys.find_inclusion_dependencies({"wide": wide_df, "narrow": narrow_df}),
        [
            ("wide", "c63", "narrow", "id", 4, 8, 4, 1.0),
            ("narrow", "id", "wide", "c63", 8, 4, 4, 0.5),
        ],
    )
