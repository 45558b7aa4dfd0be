"""Natural key and foreign key checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.functions.numbers import truncate
from tidymart.functions.times import parse_timestamp
from tidymart.layouts import (
    CATEGORY_FOREIGN_KEY,
    TABLE_SCHEMAS,
    PURCHASED,
    RECORD_FOREIGN_KEYS,
)
from tidymart.operators.frames import prepend_literals, union_named_tables, union_all
from tidymart.operators.joins import lookup, materialize_if_large
from tidymart.operators.keys import (
    find_inclusion_dependencies,
    key_uniqueness_report,
    foreign_key_report,
)
from tidymart.operators.missing import is_complete, require_values
from tidymart.session import run_concurrently
from tidymart.sources.tables import load, load_tables

LINKED_TABLES = (*TABLE_SCHEMAS, CATEGORY_FOREIGN_KEY.parent)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicates, and key conflicts that remain after deduplication, per table with a natural key."""
    tables = load_tables(
        spark, data_dir, [name for name, schema in TABLE_SCHEMAS.items() if schema.key]
    )
    return union_named_tables(
        {
            name: key_uniqueness_report(df, TABLE_SCHEMAS[name].key)
            for name, df in tables.items()
        }
    )


def conflicting_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review IDs with conflicting truncated scores or order IDs, where keeping only the first row loses data."""
    reviews = require_values(load(spark, data_dir, "order_reviews"), ["review_id"])
    score = truncate(F.col("review_score"))
    review_stats = reviews.groupBy("review_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct(score).alias("n_scores"),
        F.min_by(score, ROW_NO).alias("first_score"),
        F.max_by(score, ROW_NO).alias("last_score"),
    )
    return review_stats.where("n_orders > 1 OR n_scores > 1")


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, orphaned rows and unreferenced parent keys for each foreign key in the raw tables."""
    tables = load_tables(spark, data_dir, LINKED_TABLES)
    children_by_parent: dict[tuple[str, str], dict[str, DataFrame]] = {}
    for fk in (*RECORD_FOREIGN_KEYS, CATEGORY_FOREIGN_KEY):
        child_keys = children_by_parent.setdefault((fk.parent, fk.parent_column), {})
        child_keys[fk.child] = tables[fk.child].select(fk.child_column)
    reports = union_all(
        prepend_literals(
            foreign_key_report(tables[parent].select(key), children),
            parent_table=parent,
        )
        for (parent, key), children in children_by_parent.items()
    )
    return reports.select("child_table", *reports.drop("child_table").columns)


def _survives_cleaning(table_name: str, df: DataFrame) -> Column:
    """Return a predicate that is true if cleaning keeps the row or an exact duplicate of it."""
    return (
        parse_timestamp(F.col(PURCHASED)).isNotNull()
        if table_name == "shop_orders"
        else is_complete(df)
    )


def orphans_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items, payments and reviews whose order, product or seller exists but is dropped by cleaning."""
    parents = ("shop_orders", "products", "sellers")
    foreign_keys = [fk for fk in RECORD_FOREIGN_KEYS if fk.parent in parents]
    tables = load_tables(
        spark, data_dir, {*parents, *(fk.child for fk in foreign_keys)}
    )

    def find_dropped_ids(name: str) -> DataFrame:
        grouped = tables[name].groupBy(
            F.col(TABLE_SCHEMAS[name].key[0]).alias("parent_id")
        )
        flagged_ids = grouped.agg(
            F.bool_or(_survives_cleaning(name, tables[name])).alias("survives")
        )
        return materialize_if_large(
            flagged_ids.where("NOT survives").select("parent_id")
        )

    dropped_ids = run_concurrently(spark, find_dropped_ids, parents)
    orphans = []
    for fk in foreign_keys:
        child_rows = tables[fk.child].select(
            ROW_NO, F.col(fk.child_column).alias("parent_id")
        )
        orphaned = lookup(child_rows, dropped_ids[fk.parent], "parent_id", "left_semi")
        orphans.append(
            prepend_literals(orphaned, child_table=fk.child, parent_table=fk.parent)
        )
    return union_all(orphans).select("child_table", ROW_NO, "parent_table", "parent_id")


def discover_join_keys(
    spark: SparkSession, data_dir: str, min_containment: float = 0.5
) -> DataFrame:
    """Find candidate join keys between tables by value containment, ignoring column names."""
    return find_inclusion_dependencies(
        load_tables(spark, data_dir, LINKED_TABLES), min_containment
    )
