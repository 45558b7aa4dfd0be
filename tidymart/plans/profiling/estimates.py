"""Approximate profiles for tables that are too expensive to profile exactly. No input rows are shuffled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidymart.layouts import RECORD_FOREIGN_KEYS, ForeignKey
from tidymart.operators import sketches
from tidymart.operators.frames import prepend_literals, report_per_table, union_all
from tidymart.plans.profiling.columns import select_columns_by_type
from tidymart.sources.tables import load_columns, load_tables

JOIN_COLUMNS = {
    "geolocation": ["geolocation_zip_code_prefix"],
    "shop_customers": ["customer_zip_code_prefix", "customer_unique_id"],
    "order_items": ["order_id", "product_id", "seller_id"],
}


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric column, with a rank error well under 0.1%."""
    return report_per_table(
        select_columns_by_type(load_tables(spark, data_dir), NumericType),
        sketches.estimate_quartiles,
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column, to distinguish keys from categorical columns."""
    return report_per_table(
        load_tables(spark, data_dir), sketches.estimate_distinct_values
    )


def approx_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's duplicate row count, to decide whether deduplication is worth a shuffle."""
    return report_per_table(load_tables(spark, data_dir), sketches.estimate_duplicates)


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot join keys that account for more than ``share`` of their column and would skew a join."""
    tables = load_columns(spark, data_dir, JOIN_COLUMNS)
    return union_all(
        sketches.estimate_frequent_values(df, df.columns, share)
        for df in tables.values()
    )


def _estimate_overlap(link: ForeignKey) -> Column:
    child = F.col("sketches")[f"{link.child}.{link.child_column}"]
    parent = F.col("sketches")[f"{link.parent}.{link.parent_column}"]
    n_child = F.theta_sketch_estimate(child)
    n_parent = F.theta_sketch_estimate(parent)
    return F.struct(
        F.lit(link.child).alias("child_table"),
        F.lit(link.parent).alias("parent_table"),
        n_child.alias("n_child"),
        n_parent.alias("n_parent"),
        F.least(
            F.theta_sketch_estimate(F.theta_intersection(child, parent)),
            n_child,
            n_parent,
        ).alias("n_shared"),
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct child, parent and shared key counts for each foreign key, without a join."""
    tables = load_tables(spark, data_dir)
    key_cols = {(link.child, link.child_column) for link in RECORD_FOREIGN_KEYS}
    key_cols |= {(link.parent, link.parent_column) for link in RECORD_FOREIGN_KEYS}
    sketches_df = union_all(
        prepend_literals(
            sketches.key_sketch(tables[table], name), end=f"{table}.{name}"
        )
        for table, name in sorted(key_cols)
    )
    sketch_map_df = sketches_df.agg(
        F.map_from_entries(F.collect_list(F.struct("end", "sketch"))).alias("sketches")
    )
    return sketch_map_df.select(
        F.inline(F.array(*map(_estimate_overlap, RECORD_FOREIGN_KEYS)))
    )
