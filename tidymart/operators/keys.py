"""Key uniqueness and referential integrity checks. These aggregate instead of joining, so hot keys add no cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tidymart.functions.names import columns
from tidymart.operators.columns import data_columns
from tidymart.operators.duplicates import (
    COPIES,
    text_fingerprint,
    count_row_occurrences,
    total,
)
from tidymart.operators.frames import union_all
from tidymart.operators.missing import is_complete

_WORD_BITS = 64


def key_uniqueness_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report uniqueness metrics for a candidate key.

    ``n_missing_key`` counts rows with an incomplete key, which the other metrics exclude. Of the ``n_keys`` keys,
    ``n_repeated`` have multiple rows and ``n_conflicting`` have differing rows. ``max_rows`` is the most rows per key.
    """
    key_counts = count_row_occurrences(df).groupBy(*columns(keys))
    key_counts = key_counts.agg(
        F.sum(COPIES).alias("__rows"), F.count("*").alias("__variants")
    )
    has_key = is_complete(key_counts, keys)
    n_rows = F.col("__rows")
    return key_counts.agg(
        total(F.when(~has_key, n_rows)).alias("n_missing_key"),
        F.count_if(has_key).alias("n_keys"),
        F.count_if(has_key & (n_rows > 1)).alias("n_repeated"),
        F.count_if(has_key & (F.col("__variants") > 1)).alias("n_conflicting"),
        F.coalesce(F.max(F.when(has_key, n_rows)), F.lit(0)).alias("max_rows"),
    )


def foreign_key_report(
    parent_keys: DataFrame, child_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Check the foreign keys of child tables against one parent. Each DataFrame must contain only its key column.

    Reports per ``child_table``: ``n_rows``, ``n_missing`` (null keys), ``n_orphans`` (rows with no matching parent),
    their distinct ``n_orphan_keys``, and ``n_unused_keys`` (unreferenced parent keys). The parent is scanned once.
    """
    key_dfs = [parent_keys, *child_keys.values()]
    tagged_keys = union_all(
        df.toDF("key").withColumn("side", F.lit(i)) for i, df in enumerate(key_dfs)
    )
    key_counts = tagged_keys.groupBy("key").agg(
        *[F.expr(f"count_if(side = {i}) AS n_{i}") for i in range(len(key_dfs))]
    )
    has_key = F.col("key").isNotNull()
    in_parent = F.col("n_0") > 0

    reports = []
    for i, name in enumerate(child_keys, 1):
        n_rows = F.col(f"n_{i}")
        reports.append(
            F.struct(
                F.lit(name).alias("child_table"),
                total(n_rows).alias("n_rows"),
                total(F.when(~has_key, n_rows)).alias("n_missing"),
                total(F.when(has_key & ~in_parent, n_rows)).alias("n_orphans"),
                F.count_if(has_key & ~in_parent & (n_rows > 0)).alias("n_orphan_keys"),
                F.count_if(has_key & in_parent & (n_rows == 0)).alias("n_unused_keys"),
            )
        )
    return key_counts.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def _count_values_by_column_set(values_df: DataFrame, n_columns: int) -> DataFrame:
    """Count the distinct values found in exactly each column set (``members``). Sets are shuffled as bitmasks."""
    offsets = range(0, n_columns, _WORD_BITS)
    mask_cols = [f"word_{offset}" for offset in offsets]
    mask_exprs = [
        F.expr(
            f"bit_or(if(member - {offset} BETWEEN 0 AND {_WORD_BITS - 1}, shiftleft(1L, member - {offset}), 0))"
        )
        for offset in offsets
    ]
    masks = values_df.groupBy("is_text", "value").agg(
        *[mask.alias(name) for mask, name in zip(mask_exprs, mask_cols, strict=True)]
    )
    is_member = f"bit_get(array({', '.join(mask_cols)})[int(i DIV {_WORD_BITS})], i % {_WORD_BITS}) = 1"
    members = F.expr(f"filter(sequence(0, {n_columns - 1}), i -> {is_member})")
    return (
        masks.groupBy(*mask_cols)
        .agg(F.count("*").alias("n_values"))
        .select(members.alias("members"), "n_values")
    )


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_containment: float = 0.5
) -> DataFrame:
    """Find string or integer columns sharing at least ``min_containment`` of their values with another table's column.

    A single shuffle finds the set of columns containing each distinct value. Distinct values are then counted
    per column set, so column pairs are generated from that small summary rather than per value.
    """
    column_refs, value_dfs = [], []
    for table_name, df in tables.items():
        for dtype in (StringType, LongType):
            if cols := data_columns(df, dtype):
                fingerprints = F.array(
                    *[text_fingerprint(value.cast("string")) for value in columns(cols)]
                )
                value_dfs.append(
                    df.select(
                        F.posexplode(fingerprints).alias("index", "value")
                    ).selectExpr(
                        f"{len(column_refs)} + index AS member",
                        f"{dtype is StringType} AS is_text",
                        "value",
                    )
                )
                column_refs += [(table_name, name) for name in cols]

    overlap_counts = (
        _count_values_by_column_set(
            union_all(value_dfs).where("value IS NOT NULL"), len(column_refs)
        )
        # With a plain explode, Spark would infer a filter on members and push it down to run on every value.
        .withColumn("source", F.explode_outer("members"))
        .withColumn("target", F.explode_outer("members"))
        .groupBy("source", "target")
        .agg(F.sum("n_values").alias("n_shared"))
    )
    table_names, column_names = (
        F.lit(list(names)) for names in zip(*column_refs, strict=True)
    )
    # A column's largest overlap is with itself, which equals its distinct count.
    distinct_counts = {
        side: F.max("n_shared").over(Window.partitionBy(side))
        for side in ("source", "target")
    }
    pairs = overlap_counts.select(
        table_names[F.col("source")].alias("from_table"),
        column_names[F.col("source")].alias("from_column"),
        table_names[F.col("target")].alias("to_table"),
        column_names[F.col("target")].alias("to_column"),
        distinct_counts["source"].alias("n_from"),
        distinct_counts["target"].alias("n_to"),
        "n_shared",
    ).withColumn("containment", F.expr("n_shared / n_from"))
    return pairs.where(
        (F.col("from_table") != F.col("to_table"))
        & (F.col("containment") >= min_containment)
    )
