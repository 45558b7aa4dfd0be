"""Row, column and missing value counts after each cleaning step.

Running the steps separately would scan the table once per step. Instead, the table is grouped once and each step
is expressed as the number of rows and missing values remaining per group.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.layouts import (
    ORDER_TIMES,
    PURCHASED,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_TIMESTAMP_COLUMNS,
)
from tidymart.operators.columns import data_columns
from tidymart.operators.duplicates import COPIES, total
from tidymart.operators.missing import count_missing_per_row
from tidymart.plans.preparation.rules import parse_times


class _StepCounts(NamedTuple):
    """Row, column and missing value counts for one group after a cleaning step."""

    n_rows: Column
    n_columns: int
    n_missing: Column


def _build_step_report(
    grouped_df: DataFrame, steps: Mapping[str, _StepCounts]
) -> DataFrame:
    step_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(step_no).alias("step_no"),
            total(counts.n_rows).alias("n_rows"),
            F.lit(counts.n_columns).alias("n_columns"),
            total(counts.n_missing).alias("n_missing"),
        )
        for step_no, (step, counts) in enumerate(steps.items())
    ]
    return grouped_df.agg(F.array(*step_structs).alias("steps")).select(
        F.inline("steps")
    )


def catalogue_steps(grouped_df: DataFrame) -> DataFrame:
    """The steps of products or sellers, from the table's distinct rows and their ``COPIES``."""
    distinct_df = grouped_df.drop(COPIES)
    n_cols = len(data_columns(distinct_df))
    n_copies = F.col(COPIES)
    n_missing = count_missing_per_row(distinct_df)
    return _build_step_report(
        grouped_df,
        {
            "read": _StepCounts(n_copies, n_cols, n_copies * n_missing),
            "drop_incomplete": _StepCounts(
                F.when(n_missing == 0, n_copies), n_cols, F.lit(0)
            ),
            "drop_duplicates": _StepCounts(F.when(n_missing == 0, 1), n_cols, F.lit(0)),
        },
    )


def order_steps(grouped_df: DataFrame) -> DataFrame:
    """The steps of orders, from the table's distinct rows and their ``COPIES``."""
    cols = data_columns(grouped_df.drop(COPIES))
    parsed_df = parse_times(
        grouped_df.withColumn("__text_gaps", count_missing_per_row(grouped_df, cols)),
        ORDER_TIMES,
    )
    n_copies = F.col(COPIES)
    raw_missing = F.col("__text_gaps")
    parsed_missing = count_missing_per_row(parsed_df, cols)
    total_missing = parsed_missing + count_missing_per_row(parsed_df, ORDER_TIMES)
    is_purchased = F.col(PURCHASED).isNotNull()
    n_cols = len(cols)
    n_total_cols = len(cols) + len(ORDER_TIMES)
    return _build_step_report(
        parsed_df,
        {
            "read": _StepCounts(n_copies, n_cols, n_copies * raw_missing),
            "drop_duplicates": _StepCounts(F.lit(1), n_cols, raw_missing),
            "parse_times": _StepCounts(F.lit(1), n_cols, parsed_missing),
            "add_clean": _StepCounts(F.lit(1), n_total_cols, total_missing),
            "require_purchase": _StepCounts(
                F.when(is_purchased, 1),
                n_total_cols,
                F.when(is_purchased, total_missing),
            ),
        },
    )


def review_steps(reviews: DataFrame) -> DataFrame:
    """Compute per-step counts for reviews. Only IDs and counts are shuffled."""
    cols = data_columns(reviews)
    output_cols = [name for name in cols if name not in REVIEW_COMMENT_COLUMNS]
    parsed_df = parse_times(
        reviews.withColumn("__text_gaps", count_missing_per_row(reviews)),
        REVIEW_TIMESTAMP_COLUMNS,
    )
    grouped_df = parsed_df.groupBy("review_id").agg(
        F.count("*").alias("n_rows"),
        F.sum("__text_gaps").alias("text_gaps"),
        F.sum(count_missing_per_row(parsed_df, cols)).alias("parsed_gaps"),
        F.sum(count_missing_per_row(parsed_df, output_cols)).alias("kept_gaps"),
        F.min_by(count_missing_per_row(parsed_df, output_cols), ROW_NO).alias(
            "first_gaps"
        ),
    )
    n_rows = F.col("n_rows")
    return _build_step_report(
        grouped_df,
        {
            "read": _StepCounts(n_rows, len(cols), F.col("text_gaps")),
            "parse_times": _StepCounts(n_rows, len(cols), F.col("parsed_gaps")),
            "drop_comments": _StepCounts(n_rows, len(output_cols), F.col("kept_gaps")),
            "first_per_id": _StepCounts(
                F.lit(1), len(output_cols), F.col("first_gaps")
            ),
        },
    )
