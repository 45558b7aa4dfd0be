"""Operators to count, flag and remove duplicate rows. Missing values compare as equal.

All operators use aggregations instead of window functions, so heavily duplicated rows are combined
map-side rather than all being shuffled to a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO, column, columns
from tidymart.operators.columns import data_columns, require_columns
from tidymart.operators.joins import lookup, materialize_if_large
from tidymart.operators.missing import nans_to_null

COPIES = "__copies"
"""Column holding the number of input rows that a deduplicated row represents."""

_DIGEST_LENGTH = 64


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(col), F.lit(0))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the lowest ``row_no`` if present and adding the occurrence count as ``COPIES``."""
    row_no_aggs = [F.min(ROW_NO).alias(ROW_NO)] if ROW_NO in df.columns else []
    deduplicated = (
        nans_to_null(df)
        .groupBy(*columns(data_columns(df)))
        .agg(*row_no_aggs, F.count("*").alias(COPIES))
    )
    return deduplicated.select(*columns(df.columns), COPIES)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the first occurrence."""
    return deduplicate_with_counts(df).drop(COPIES)


def text_fingerprint(text: Column) -> Column:
    """Return a compact key for equality comparisons: the text itself if short, otherwise its SHA-256 digest."""
    return F.when(F.octet_length(text) >= _DIGEST_LENGTH, F.sha2(text, 256)).otherwise(
        text
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_with_counts`, but shuffles long strings as digests. Use when only counts are needed."""
    key_cols = [
        (
            text_fingerprint(column(name)).alias(name)
            if dtype == "string"
            else column(name)
        )
        for name, dtype in df.dtypes
        if name != ROW_NO
    ]
    return deduplicate_with_counts(df.select(*key_cols))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Count duplicate rows as ``n_duplicates``, excluding first occurrences: three identical rows count as 2."""
    return count_row_occurrences(df).agg(total(F.col(COPIES) - 1).alias("n_duplicates"))


def count_duplicates_by_hash(df: DataFrame) -> DataFrame:
    """Like :func:`duplicate_count`, but optimized for tables with few or no duplicates.

    Only 8-byte hashes are shuffled. Rows that share a hash are then compared in full, so the count is exact.
    """
    hashed = nans_to_null(df).withColumn(
        "__hash", F.xxhash64(*columns(data_columns(df)))
    )
    dup_hashes = materialize_if_large(
        hashed.groupBy("__hash")
        .agg(F.count("*").alias(COPIES))
        .where(F.col(COPIES) > 1)
    )
    return duplicate_count(
        lookup(hashed, dup_hashes, "__hash", "left_semi").drop("__hash")
    )


def duplicate_histogram(df: DataFrame) -> DataFrame:
    """Return the row ``count`` by ``is_duplicate`` (false for first occurrences), largest first, omitting zeros."""
    originals = F.struct(F.count("*").alias("count"), F.lit(True).alias("is_first"))
    duplicates = F.struct(
        total(F.col(COPIES) - 1).alias("count"), F.lit(False).alias("is_first")
    )
    buckets = count_row_occurrences(df).agg(
        F.sort_array(F.array(originals, duplicates), asc=False).alias("buckets")
    )
    return (
        buckets.select(F.inline("buckets"))
        .where("count > 0")
        .selectExpr("NOT is_first AS is_duplicate", "count")
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    require_columns(df, [*keys, order_by])
    non_key_cols = F.struct(*columns(name for name in df.columns if name not in keys))
    deduplicated = (
        nans_to_null(df)
        .groupBy(*columns(keys))
        .agg(agg_func(non_key_cols, column(order_by)).alias("__row"))
    )
    return deduplicated.select(*columns(keys), "__row.*").select(*columns(df.columns))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = ROW_NO
) -> DataFrame:
    """Return the earliest row for each key by ``order_by``. Missing keys are grouped together."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = ROW_NO
) -> DataFrame:
    """Return the latest row for each key by ``order_by``. Missing keys are grouped together."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def flag_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Add ``first_row_no``, the row number of each row's first occurrence, and ``is_duplicate`` for later ones.

    Rows are compared on ``keys``, which defaults to all data columns. Only keys with duplicates are joined
    back to the input.
    """
    keys = data_columns(df) if keys is None else keys
    require_columns(df, [*keys, ROW_NO])
    normalized = nans_to_null(df)
    duplicate_keys = deduplicate_with_counts(df.select(ROW_NO, *columns(keys))).where(
        F.col(COPIES) > 1
    )
    originals = duplicate_keys.select(
        *columns(keys), F.col(ROW_NO).alias("first_row_no")
    )
    first_row_no = F.coalesce("first_row_no", ROW_NO)
    joined = lookup(normalized, originals, keys, nulls_match=True)
    return joined.withColumns(
        {"first_row_no": first_row_no, "is_duplicate": first_row_no != F.col(ROW_NO)}
    )
