"""Table profiling: shape, data types, missing values, duplicates, summary statistics and frequent values.

Reports are small DataFrames that can be stored and compared. ``row_no`` is always excluded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidymart.functions.names import ROW_NO, column
from tidymart.operators.columns import data_columns, select_column
from tidymart.operators.distributions import summarize
from tidymart.operators.duplicates import COPIES, count_row_occurrences, total
from tidymart.operators.frames import create_small_df, union_all, fill_missing_keys
from tidymart.operators.missing import (
    is_complete,
    count_missing_per_row,
    missing_flags,
    nans_to_null,
)

COLUMN_ID = "column_id"


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(data_columns(df))).alias("n_columns")
    )


def list_columns(df: DataFrame) -> DataFrame:
    """Return the ``position`` and ``column_name`` of every data column, using only the schema."""
    return create_small_df(
        df.sparkSession, enumerate(data_columns(df)), "position int, column_name string"
    )


def _missing_count_aggs(
    df: DataFrame, col_names: Sequence[str], weight: Column
) -> list[Column]:
    missing_counts = [
        total(F.when(is_missing, weight))
        for is_missing in missing_flags(df, col_names).values()
    ]
    return [
        total(weight).alias("n_rows"),
        F.array(*missing_counts).cast("array<bigint>").alias("gaps"),
    ]


def table_counts_from_groups(row_counts: DataFrame) -> DataFrame:
    """The counts of :func:`table_counts`, taken from a table's distinct rows and their ``COPIES``."""
    col_names = [name for name in data_columns(row_counts) if name != COPIES]
    is_complete_row = is_complete(row_counts, col_names)
    counts = row_counts.agg(
        *_missing_count_aggs(row_counts, col_names, F.col(COPIES)),
        F.count("*").alias("n_first"),
        total(F.when(is_complete_row, F.col(COPIES))).alias("n_complete"),
        F.count_if(is_complete_row).alias("n_clean"),
    )
    return counts.withColumns(
        {
            "n_columns": F.lit(len(col_names)),
            "n_missing": F.expr("aggregate(gaps, 0L, (so_far, n) -> so_far + n)"),
            "n_duplicates": F.expr("n_rows - n_first"),
        }
    )


def table_counts(df: DataFrame) -> DataFrame:
    """Compute all audit counts as a single row, using one scan and one shuffle.

    Returns ``n_rows``, ``n_columns``, ``n_missing`` (missing values), ``gaps`` (array of missing counts per column),
    ``n_first`` (distinct rows), ``n_duplicates``, ``n_complete`` (complete rows) and ``n_clean`` (distinct complete rows).
    """
    return table_counts_from_groups(count_row_occurrences(df))


def column_report(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Build the :func:`table_info` report from precomputed table counts."""
    col_names = data_columns(df)
    dtypes = [dtype for name, dtype in df.dtypes if name != ROW_NO]
    return counts.select(
        "n_rows", F.posexplode("gaps").alias("position", "n_missing")
    ).select(
        F.lit(col_names).cast("array<string>")[F.col("position")].alias("column_name"),
        "position",
        F.lit(dtypes).cast("array<string>")[F.col("position")].alias("data_type"),
        "n_rows",
        F.expr("n_rows - n_missing").alias("n_present"),
        "n_missing",
    )


def table_info(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``position``, ``data_type``, ``n_rows``, ``n_present`` and ``n_missing`` per column."""
    return column_report(
        df, df.agg(*_missing_count_aggs(df, data_columns(df), F.lit(1)))
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """Return ``n_missing`` per ``column_name``, including columns with no missing values."""
    return table_info(df).select("column_name", "n_missing")


def missing_total(df: DataFrame) -> DataFrame:
    """Return the total number of missing values as ``n_missing``."""
    return df.agg(total(count_missing_per_row(df)).alias("n_missing"))


def aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute the same named aggregates for several columns in one pass, returning one row per ``column_name``."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *agg_exprs)
        for name, agg_exprs in aggregates.items()
    ]
    return (
        nans_to_null(df).agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
    )


def unpivot_tables(tables: Mapping[str, DataFrame], value_type: str) -> DataFrame:
    """Unpivot all data columns into ``column_id`` and ``value`` rows, dropping missing values.

    An integer ID is a cheaper grouping key than the table and column names.
    """
    unpivoted_dfs, id_offset = [], 0
    for df in tables.values():
        values = [column(name).cast(value_type) for name in data_columns(df)]
        exploded = nans_to_null(df).select(
            F.posexplode(F.array(*values).cast(f"array<{value_type}>")).alias(
                "place", "value"
            )
        )
        unpivoted_dfs.append(
            exploded.selectExpr(f"{id_offset} + place AS {COLUMN_ID}", "value")
        )
        id_offset += len(values)
    return union_all(unpivoted_dfs).where("value IS NOT NULL")


def _column_list(tables: Mapping[str, DataFrame]) -> tuple[list[tuple], str]:
    qualified_names = [
        (table, name) for table, df in tables.items() for name in data_columns(df)
    ]
    rows = [(*name, column_id) for column_id, name in enumerate(qualified_names)]
    return rows, f"table_name string, column_name string, {COLUMN_ID} int"


def with_column_names(tables: Mapping[str, DataFrame], report: DataFrame) -> DataFrame:
    """Replace the ``column_id`` from :func:`unpivot_tables` with ``table_name`` and ``column_name``."""
    column_lookup = create_small_df(report.sparkSession, *_column_list(tables))
    return F.broadcast(column_lookup).join(report, COLUMN_ID).drop(COLUMN_ID)


def reindex_by_column(
    tables: Mapping[str, DataFrame], report: DataFrame, zeros: Sequence[str]
) -> DataFrame:
    """Replace ``column_id`` with table and column names, adding rows for empty columns with ``zeros`` set to 0."""
    return fill_missing_keys(report, *_column_list(tables), zeros).drop(COLUMN_ID)


def describe_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column; all must be numeric."""
    return reindex_by_column(
        tables,
        summarize(unpivot_tables(tables, "double"), [COLUMN_ID]),
        zeros=["count"],
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values, breaking ties by the smallest value."""
    return F.min_by(
        value_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)),
    )


def _value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return (
        unpivot_tables(tables, "string")
        .groupBy(COLUMN_ID, "value")
        .agg(F.count("*").alias("n_rows"))
    )


def describe_texts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's non-null ``count``, distinct count (``unique``), mode (``top``) and its ``freq``."""
    report = _value_counts(tables).groupBy(COLUMN_ID)
    report = report.agg(
        F.sum("n_rows").alias("count"),
        F.count("*").alias("unique"),
        most_frequent("value", "n_rows").alias("top"),
        F.max("n_rows").alias("freq"),
    )
    return reindex_by_column(tables, report, zeros=["count", "unique"])


def describe_table(df: DataFrame) -> DataFrame:
    """Summarize the numeric columns or, if there are none, summarize every column as text."""
    non_numeric_cols = set(data_columns(df)) - set(data_columns(df, NumericType))
    if non_numeric_cols == set(data_columns(df)):
        return describe_texts({"": df}).drop("table_name")
    return describe_numbers({"": df.drop(*non_numeric_cols)}).drop("table_name")


def describe_column(df: DataFrame, name: str) -> DataFrame:
    """Run :func:`describe_table` on a single column."""
    return describe_table(select_column(df, name))


def top_values(tables: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values per column as ``position``, ``value``, ``n_rows`` and ``share``.

    Spark applies the rank limit before the window shuffle, so each task emits at most ``k`` values per column.
    """
    counts = _value_counts(tables)
    rank = F.row_number().over(
        Window.partitionBy(COLUMN_ID).orderBy(F.desc("n_rows"), "value")
    )
    top_k = counts.withColumn("rank", rank).where(F.col("rank") <= k)
    totals = counts.groupBy(COLUMN_ID).agg(F.sum("n_rows").alias("n_present"))
    shares = top_k.join(F.broadcast(totals), COLUMN_ID).selectExpr(
        COLUMN_ID,
        "rank - 1 AS position",
        "value",
        "n_rows",
        "n_rows / n_present AS share",
    )
    return with_column_names(tables, shares)
