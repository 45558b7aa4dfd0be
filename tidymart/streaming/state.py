"""Stateful streaming operators that spread hot keys across tasks to reduce skew."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidymart.functions.missing import FLOAT_TYPES
from tidymart.functions.names import column, columns
from tidymart.operators.duplicates import last_per_key, total
from tidymart.session import add_library_to_worker_path
from tidymart.sources.keyed_table import KeyedTable
from tidymart.streaming.runtime import start


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the SHA-256 digest of the key columns. Adding zero normalizes -0.0 to 0.0 so both hash the same."""
    float_cols = {name for name, dtype in df.dtypes if dtype in FLOAT_TYPES}
    key_strings = [
        (column(key) + 0.0 if key in float_cols else column(key)).cast("string")
        for key in keys
    ]
    return F.unhex(F.sha2(F.to_json(F.array(*key_strings)), 256))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["__key"].unique(), batch["__key"]))


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` on first arrival, dropping duplicates no matter how late they are.

    Nulls compare equal. Streaming ``dropDuplicates`` shuffles all rows for a key to one task, so each Arrow batch is
    deduplicated map-side first to reduce skew. The state store holds one digest per key, regardless of row width.
    """
    add_library_to_worker_path(df.sparkSession)
    keyed_df = df.select(*columns(keys), _hash_keys(df, keys).alias("__key"))
    return (
        keyed_df.mapInArrow(_deduplicate_within_batches, keyed_df.schema)
        .dropDuplicates(["__key"])
        .drop("__key")
    )


def compute_running_counts(
    df: DataFrame,
    group_col: str,
    sum_exprs: Mapping[str, Column],
    distinct_df: DataFrame,
    distinct_count_col: str,
) -> DataFrame:
    """Compute running sums of ``sum_exprs`` over ``df`` and a running row count of ``distinct_df`` for each group."""
    increments_df = df.select(
        group_col, *[expr.alias(name) for name, expr in sum_exprs.items()]
    )
    combined_df = increments_df.unionByName(
        distinct_df.select(group_col, F.lit(1).alias(distinct_count_col)),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(group_col).agg(
        *[total(name).alias(name) for name in (*sum_exprs, distinct_count_col)]
    )


def _get_counts_table(spark: SparkSession, folder: str, group_col: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/table",
        [group_col],
        lambda df: last_per_key(df, [group_col], order_by="batch_id"),
    )


def start_counts_upsert(
    counts_df: DataFrame,
    group_col: str,
    folder: str,
    interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    """Start a query that upserts the totals of the groups updated in each micro-batch.

    Writing totals rather than increments makes replays idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        versioned_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        _get_counts_table(batch_df.sparkSession, folder, group_col).upsert(versioned_df)

    writer = counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(counts_df.sparkSession, writer, folder, interval, state_partitions)


def read_counts(spark: SparkSession, folder: str, group_col: str) -> DataFrame:
    """Read the counts written so far by :func:`start_counts_upsert`."""
    return _get_counts_table(spark, folder, group_col).read().drop("batch_id")
