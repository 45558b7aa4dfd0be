"""Test that operators return the same rows and statistics as pandas for the same delimited file."""

import pandas as pd
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import generate_edge_case_marketplace, to_delimited_text
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators import duplicates, missing, ordering, profile
from tidymart.sources.delimited import read_tsv
from tidymart.sources.parquet import materialize

ROW_SELECTION_CASES = {
    "first rows": (ordering.head, pd.DataFrame.head),
    "complete rows": (missing.drop_incomplete, pd.DataFrame.dropna),
    "priced rows": (
        lambda df: missing.require_values(df, ["price"]),
        lambda df: df.dropna(subset="price"),
    ),
    "distinct rows": (duplicates.distinct_rows, pd.DataFrame.drop_duplicates),
    "first per key": (
        lambda df: duplicates.first_per_key(df, ["price"]),
        lambda df: df.drop_duplicates("price"),
    ),
    "repeats": (
        lambda df: duplicates.flag_duplicates(df).where("is_duplicate"),
        lambda df: df[df.duplicated()],
    ),
}


@pytest.fixture(scope="module")
def both(spark, tmp_path_factory):
    """Return the order items as Spark and pandas DataFrames, with the pandas index set to the row number."""
    path = tmp_path_factory.mktemp("lines") / "order_items.csv"
    rows = [
        row[1:]
        for row in generate_edge_case_marketplace()["order_items"]
        if "\n" not in (row[5] or "")
    ]
    path.write_text(
        to_delimited_text([TABLE_SCHEMAS["order_items"].columns, *rows], "\t")
    )
    return materialize(read_tsv(spark, str(path))), pd.read_table(path).rename(
        index=lambda i: i + 1
    )


@pytest.mark.parametrize("choice", ROW_SELECTION_CASES)
def test_row_selection_matches_pandas(both, choice):
    spark_df, pandas_df = (
        select_rows(df)
        for select_rows, df in zip(ROW_SELECTION_CASES[choice], both, strict=True)
    )
    assert sorted(row.row_no for row in spark_df.collect()) == list(pandas_df.index)


def test_sort_order_matches_pandas(both):
    spark_df, pandas_df = both
    expected = pandas_df.sort_values("price", ascending=False, kind="stable").index
    assert [
        row.row_no
        for row in ordering.sort_rows(spark_df, "price", ascending=False).collect()
    ] == list(expected)


def test_counts_and_statistics_match_pandas(both):
    spark_df, pandas_df = both
    assert profile.shape(spark_df).first() == pandas_df.shape
    assert collect_rows(profile.missing_by_column(spark_df)) == list(
        pandas_df.isna().sum().items()
    )
    assert collect_rows(duplicates.duplicate_histogram(spark_df)) == list(
        pandas_df.duplicated().value_counts().items()
    )
    expected_stats = [
        (name, int(values.iloc[0]), *values.iloc[1:])
        for name, values in pandas_df.describe().items()
    ]
    assert_same_rows(profile.describe_table(spark_df), expected_stats)
    assert profile.describe_column(spark_df, "seller_id").first()[1:] == tuple(
        pandas_df["seller_id"].describe()
    )
