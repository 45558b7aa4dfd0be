"""Backfill helpers that replay a stored table as batches for an incremental job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO

DEFAULT_BATCHES = 3


def split_into_batches(
    df: DataFrame, n_batches: int = DEFAULT_BATCHES, row_id: str = ROW_NO
) -> list[DataFrame]:
    """Hash-partition all rows into disjoint batches of roughly equal size, so rows arrive out of order."""
    return [
        df.where(F.pmod(F.xxhash64(row_id), F.lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    ]


def simulate_at_least_once(
    df: DataFrame, n_batches: int = DEFAULT_BATCHES
) -> list[tuple[int, DataFrame]]:
    """Simulate at-least-once delivery by returning all numbered batches followed by a retry of the first."""
    batches = list(enumerate(split_into_batches(df, n_batches)))
    return [*batches, batches[0]]
