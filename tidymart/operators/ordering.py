"""Sorting, top-k selection, global row positions and running totals.

A window over a whole table or a very large group runs in a single task. To avoid this, positions and running
totals range-partition the rows evenly across the shuffle partitions. Each partition is processed independently
and then offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO, column, columns
from tidymart.operators.columns import require_columns
from tidymart.operators.joins import fits_broadcast, materialize_if_large
from tidymart.operators.missing import nans_to_null
from tidymart.sources.parquet import materialize

SLICE = "__slice"

_GROUP = "__group"
_LOCAL_INDEX = "__place"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_LOCAL_INDEX_MASK = (1 << 33) - 1


def head(df: DataFrame, n: int = 5, order_by: str = ROW_NO) -> DataFrame:
    """Return the first ``n`` rows, ordered by ``order_by``.

    The cutoff value is computed from that column alone and pushed down to the scan, which can then skip
    the other columns for nearly all of the table.
    """
    require_columns(df, [order_by])
    sort_key = column(order_by)
    cutoff = (
        df.select(sort_key).orderBy(sort_key).limit(n).agg(F.max(sort_key)).scalar()
    )
    return df.where(sort_key <= cutoff).orderBy(sort_key).limit(n)


def sort_order(by: str, ascending: bool = True, order_by: str = ROW_NO) -> list[Column]:
    """Build sort keys for a column, with nulls last and ties broken by ``order_by``."""
    return [
        column(by).asc_nulls_last() if ascending else column(by).desc_nulls_last(),
        column(order_by),
    ]


def sort_rows(
    df: DataFrame, by: str, ascending: bool = True, order_by: str = ROW_NO
) -> DataFrame:
    """Sort rows by a column, with missing values last and ties broken by ``order_by``."""
    require_columns(df, [by, order_by])
    return nans_to_null(df).orderBy(*sort_order(by, ascending, order_by))


def top_k(df: DataFrame, by: str, k: int = 5, order_by: str = ROW_NO) -> DataFrame:
    """Return the ``k`` rows with the highest values. Each task keeps only its local top ``k``, avoiding a full sort."""
    return sort_rows(df, by, ascending=False, order_by=order_by).limit(k)


def enumerate_rows(small_df: DataFrame) -> DataFrame:
    """Prepend a zero-based ``position`` column to the small, ordered result of :func:`head` or :func:`top_k`."""
    entries = small_df.select(
        F.struct(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
    )
    sorted_entries = F.array_sort(
        F.collect_list("entry"), lambda a, b: F.signum(a["id"] - b["id"]).cast("int")
    )
    collected_df = entries.toDF("entry").agg(sorted_entries.alias("entries"))
    return collected_df.select(
        F.posexplode("entries").alias("position", "entry")
    ).select("position", "entry.row.*")


def range_partition(df: DataFrame, sort_keys: Sequence[Column]) -> DataFrame:
    """Range-partition by ``sort_keys`` and add the partition ID as ``SLICE``, which is non-decreasing in sort order.

    Large groups span many partitions. Bounds are sampled and vary between runs, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*sort_keys).withColumn(SLICE, F.spark_partition_id())
    )


def _partition_offset(partitioned_df: DataFrame, weight: Column) -> Column:
    totals = dict(partitioned_df.groupBy(SLICE).agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}]")


def with_position(
    df: DataFrame, sort_keys: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Prepend a consecutive, zero-based row index in global sort order. Requires one shuffle."""
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    local_index = F.monotonically_increasing_id().bitwiseAND(_LOCAL_INDEX_MASK)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {SLICE: F.spark_partition_id(), _LOCAL_INDEX: local_index}
        )
    )
    position = _partition_offset(partitioned_df, F.lit(1)) + F.col(_LOCAL_INDEX)
    return partitioned_df.select(position.alias(output_col), *columns(df.columns))


def with_offset(
    df: DataFrame,
    sort_keys: Sequence[Column],
    size_col: str,
    output_col: str = "offset",
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column ``size_col`` in global sort order.

    A table small enough to broadcast is summed in a single task, which avoids materializing its partitions.
    """
    if fits_broadcast(df):
        partitioned_df = df.coalesce(1).withColumn(SLICE, F.spark_partition_id())
        base_offset = F.lit(0)
    else:
        partitioned_df = range_partition(df, sort_keys)
        base_offset = _partition_offset(partitioned_df, column(size_col))
    running_window = (
        Window.partitionBy(SLICE)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.withColumn(
        output_col,
        base_offset + F.sum(column(size_col)).over(running_window) - column(size_col),
    ).drop(SLICE)


def running_totals(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    weight_cols: Sequence[str],
    partition_filter: Column | None = None,
) -> DataFrame:
    """For each weight column ``w``, add ``w_before`` (sum of the group's preceding rows) and ``w_total`` (group sum).

    ``partitioned_df`` comes from :func:`range_partition`, ordered by ``group_cols`` and then ``order_by``.
    ``partition_filter`` prunes unneeded partitions. It is applied to one row per group and partition, with ``w`` summed.
    """
    # A struct group key makes the join null-safe and lets the join and the window share one shuffle.
    keyed_df = partitioned_df.withColumn(_GROUP, F.struct(*columns(group_cols)))
    group_window = Window.partitionBy(_GROUP)
    partition_totals = keyed_df.groupBy(SLICE, _GROUP).agg(
        *[F.sum(weight).alias(weight) for weight in weight_cols]
    )
    partition_totals = partition_totals.withColumns(
        {
            f"{weight}_before": F.sum(weight).over(group_window.orderBy(SLICE))
            - F.col(weight)
            for weight in weight_cols
        }
        | {
            f"{weight}_total": F.sum(weight).over(group_window)
            for weight in weight_cols
        }
    )
    if partition_filter is not None:
        partition_totals = partition_totals.where(partition_filter)

    running_window = Window.partitionBy(SLICE, _GROUP).orderBy(column(order_by))
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = {
        f"{weight}_before": F.col(f"{weight}_before")
        + F.sum(weight).over(running_window)
        - F.col(weight)
        for weight in weight_cols
    }
    return (
        keyed_df.join(
            materialize_if_large(partition_totals.drop(*weight_cols)), [SLICE, _GROUP]
        )
        .withColumns(prefix_sums)
        .drop(SLICE, _GROUP)
    )
