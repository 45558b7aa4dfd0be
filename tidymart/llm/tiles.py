"""Apply NumPy functions to a large number of bounded-size groups (tiles)."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidymart.llm.arrays import run_starts
from tidymart.session import shuffle_partitions

_RESULT_BYTES = 1 << 20


def _iter_tiles(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield each group of consecutive rows with equal keys, including groups that span batches."""
    chunks, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        bounds = [*run_starts(*key_columns).tolist(), len(batch)]
        for start, end in zip(bounds, bounds[1:], strict=False):
            key = [column[start] for column in key_columns]
            if chunks and key != current_key:
                yield pa.Table.from_batches(chunks)
                chunks = []
            chunks.append(batch[start:end])
            current_key = key
    if chunks:
        yield pa.Table.from_batches(chunks)


def _release_memory() -> None:
    """Return freed memory to the OS, so an idle Python worker does not withhold it from the executor's later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    after_task: Callable[[], None] | None = None,
) -> DataFrame:
    """Group rows by the integer columns ``keys`` and apply ``func`` to each group. The caller must bound group size.

    Unlike ``applyInArrow``, this sends many small groups in one batch. It also preserves all shuffle partitions, which
    adaptive query execution would coalesce by byte size even though the work is CPU-bound. ``after_task`` is an
    optional callback for releasing state shared by a task's tiles.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_bytes = [], 0
        for result in filter(len, map(func, _iter_tiles(batches, keys))):
            results.append(result)
            n_bytes += result.nbytes
            if n_bytes >= _RESULT_BYTES:
                yield from pa.concat_tables(results).combine_chunks().to_batches()
                results, n_bytes = [], 0
        if results:
            yield from pa.concat_tables(results).combine_chunks().to_batches()

    def process_with_cleanup(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from process_partition(batches)
        if after_task:
            after_task()
        _release_memory()

    sorted_df = df.repartition(
        shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(process_with_cleanup, schema)
