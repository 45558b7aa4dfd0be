"""Helpers for creating and combining DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def prepend_literals(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend a literal column for each keyword argument."""
    return df.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def union_named_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that have the same columns, tagging each row with its ``table_name``."""
    return union_all(
        prepend_literals(df, table_name=name) for name, df in tables.items()
    )


def report_per_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, tagged with ``table_name``."""
    return union_named_tables({name: report_fn(df) for name, df in tables.items()})


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Passing them as Arrow data avoids using Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_to_local_df(small_df: DataFrame) -> DataFrame:
    """Collect a small DataFrame into a local relation, so its rows are embedded in downstream query plans."""
    return small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)


def fill_missing_keys(
    report_df: DataFrame, keys: Iterable[Sequence], schema: str, zeros: Sequence[str]
) -> DataFrame:
    """Return one report row per key in ``keys``. Missing keys get 0 in the ``zeros`` columns and null elsewhere.

    The report has at most one row per listed key, which bounds the broadcast size.
    """
    keys_df = create_small_df(report_df.sparkSession, keys, schema)
    join_keys = [name for name in keys_df.columns if name in report_df.columns]
    return keys_df.join(F.broadcast(report_df), join_keys, "left").fillna(
        0, list(zeros)
    )
