"""Tests for operators that filter, transform, deduplicate and sort rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import NAN, add_row_numbers
from tidymart.operators import (
    columns,
    duplicates,
    inference,
    missing,
    ordering,
    validation,
)
from tidymart.operators.frames import create_small_df

# Column names that Spark would parse as nested field paths, or that collide with columns it generates.
EDGE_CASE_SCHEMA = "row_no bigint, `a.b` int, `count` double, `x ``y` string"
EDGE_CASE_ROWS = [
    (7, 1, None, "p"),
    (3, 1, NAN, "p"),
    (9, 1, None, "p"),
    (5, 2, 1.0, "p"),
    (6, 2, 1.0, "P"),
]


@pytest.fixture
def table(frame):
    return frame(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)


def test_replaced_columns_keep_position_and_derived_columns_are_appended(table):
    assert columns.replace_columns(table, ["a.b"], lambda value: -value).first() == (
        7,
        -1,
        None,
        "p",
    )
    derived_df = columns.derive_columns(table, ["x `y", "a.b"], F.upper)
    assert derived_df.columns == [*table.columns, "x `y_clean", "a.b_clean"]
    assert columns.drop_columns(table, ["a.b", "x `y"]).columns == ["row_no", "count"]
    assert columns.select_column(table, "a.b").columns == ["a.b"]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: columns.select_column(df, "nope"),
        lambda df: columns.drop_columns(df, ["nope"]),
        lambda df: columns.replace_columns(df, ["nope"], F.upper),
        lambda df: missing.require_values(df, ["nope"]),
        lambda df: duplicates.first_per_key(df, ["nope"]),
        lambda df: ordering.head(df, order_by="nope"),
    ],
)
def test_unknown_column_raises(table, operator):
    with pytest.raises(ValueError, match=r"lacks the columns \['nope'\]"):
        operator(table)


def test_nan_is_missing(table):
    assert collect_rows(missing.missing_mask(table))[:2] == [
        (7, False, True, False),
        (3, False, True, False),
    ]
    assert [row.row_no for row in missing.drop_incomplete(table).collect()] == [5, 6]
    assert missing.require_values(table, ["a.b"]).count() == 5
    assert_same_rows(missing.missing_patterns(table), [("count", 1, 3), ("-", 0, 2)])


def test_na_strings_are_missing_only_after_normalization(frame):
    df = frame("text string", [("NA",), ("",), (" ",)])
    assert missing.drop_incomplete(df).count() == 3
    assert collect_rows(missing.drop_incomplete(missing.normalize_missing(df))) == [
        (" ",)
    ]


def test_deduplication_is_null_safe_and_case_sensitive(table):
    assert (
        duplicates.duplicate_count(table).first()
        == duplicates.count_duplicates_by_hash(table).first()
        == (2,)
    )
    assert_same_rows(
        duplicates.distinct_rows(table),
        [(3, 1, None, "p"), (5, 2, 1.0, "p"), (6, 2, 1.0, "P")],
    )
    assert duplicates.distinct_rows(table.drop("row_no")).count() == 3
    flagged_df = duplicates.flag_duplicates(table).select("row_no", "first_row_no")
    assert_same_rows(flagged_df, [(3, 3), (7, 3), (9, 3), (5, 5), (6, 6)])
    assert_same_rows(
        duplicates.last_per_key(table, ["a.b"]), [(9, 1, None, "p"), (6, 2, 1.0, "P")]
    )


def test_hash_collisions_are_not_counted_as_duplicates(frame):
    assert duplicates.count_duplicates_by_hash(
        frame("a string, b string", [("x", None), (None, "x")])
    ).first() == (0,)


def test_long_strings_are_compared_in_full(frame):
    df = frame("text string", [("x" * 5000 + suffix,) for suffix in "aab"])
    assert duplicates.duplicate_count(df).first() == (1,)


@pytest.mark.parametrize(
    ("values", "histogram"),
    [
        ("", []),
        ("ab", [(False, 2)]),
        ("aab", [(False, 2), (True, 1)]),
        ("aaaa", [(True, 3), (False, 1)]),
    ],
)
def test_duplicate_histogram_sorts_by_count_desc_and_omits_zeros(
    frame, values, histogram
):
    assert (
        collect_rows(duplicates.duplicate_histogram(frame("value string", values)))
        == histogram
    )


def test_deduplication_by_key_groups_null_keys_and_keeps_rows_intact(frame):
    reviews_df = frame(
        "row_no int, id string, score int",
        add_row_numbers([("a", None), ("a", 5), (None, 2), (None, 3)]),
    )
    assert_same_rows(
        duplicates.first_per_key(reviews_df, ["id"]), [(1, "a", None), (3, None, 2)]
    )
    assert_same_rows(
        duplicates.last_per_key(reviews_df, ["id"]), [(2, "a", 5), (4, None, 3)]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([None, "a", "A"]), st.sampled_from([None, 0.0, 1.5])),
        max_size=25,
    ),
    n_partitions=st.integers(1, 5),
)
def test_duplicate_detection_is_independent_of_partitioning(
    spark_at_scale, rows, n_partitions
):
    df = create_small_df(
        spark_at_scale, add_row_numbers(rows), "row_no int, a string, b double"
    ).repartition(n_partitions)
    expected = [
        (row_no, rows.index(row) + 1, rows.index(row) + 1 < row_no)
        for row_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        duplicates.flag_duplicates(df).select("row_no", "first_row_no", "is_duplicate"),
        expected,
    )
    distinct_df = duplicates.distinct_rows(df)
    assert_same_rows(
        duplicates.distinct_rows(distinct_df),
        [(rows.index(row) + 1, *row) for row in set(rows)],
    )


def test_sort_is_stable_and_puts_missing_values_last(frame):
    df = frame(
        "row_no int, score double", [(4, 5.0), (1, None), (2, 5.0), (3, 1.0), (0, NAN)]
    ).repartition(3)
    assert [
        row.row_no for row in ordering.sort_rows(df, "score", ascending=False).collect()
    ] == [2, 4, 3, 0, 1]
    assert [row.row_no for row in ordering.sort_rows(df, "score").collect()] == [
        3,
        2,
        4,
        0,
        1,
    ]
    assert collect_rows(ordering.enumerate_rows(ordering.top_k(df, "score", 2))) == [
        (0, 2, 5.0),
        (1, 4, 5.0),
    ]
    assert [row.row_no for row in ordering.head(df, 3).collect()] == [0, 1, 2]
    assert ordering.head(df, 99).count() == 5


def test_positions_and_offsets_continue_across_partitions(spark_at_scale):
    df = spark_at_scale.range(0, 1000, 1, 5).withColumn("size", F.col("id") % 3)
    order_by = [F.desc("size"), F.col("id")]
    ids = sorted(range(1000), key=lambda row_id: (-(row_id % 3), row_id))
    assert_same_rows(
        ordering.with_position(df, order_by).select("position", "id"),
        list(enumerate(ids)),
    )
    offsets = [
        (row_id, sum(prev_id % 3 for prev_id in ids[:position]))
        for position, row_id in enumerate(ids)
    ]
    assert_same_rows(
        ordering.with_offset(df, order_by, "size").select("id", "offset"), offsets
    )


def test_infer_types_picks_first_type_matching_all_values(frame):
    raw_df = frame(
        "whole string, decimal string, flag string, time string, huge string, blank string, padded string",
        [
            ("01037", "1", "TRUE", "2018-01-02", "9223372036854775808", "NA", "1"),
            ("NA", "2.5", "false", "2018-01-03", "1", None, " 2"),
        ],
    )
    typed_df = inference.infer_types(raw_df)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
        "string",
        "string",
    ]
    assert collect_rows(typed_df.select("whole", "decimal", "flag")) == [
        (1037, 1.0, True),
        (None, 2.5, False),
    ]


def test_apply_types_raises_on_invalid_or_unsupported_cast(frame):
    raw_df = frame("weight string", [("12 kg",)])
    with pytest.raises(
        PySparkException, match="weight holds a value that is no bigint: 12 kg"
    ):
        inference.apply_types(raw_df, {"weight": "bigint"}).collect()
    with pytest.raises(ValueError, match="Cannot read weight as date"):
        inference.apply_types(raw_df, {"weight": "date"})


def test_validation_error_reports_first_violation(table):
    with pytest.raises(validation.DataError, match="in 3 row.*'row_no': 3"):
        validation.require_whole_numbers(table, "count")
    with pytest.raises(validation.DataError, match="2 repeated key.*'a.b': 1"):
        validation.require_unique(table, ["a.b"])
    validation.require_whole_numbers(table, "a.b")
    validation.require_unique(table, ["row_no"])
