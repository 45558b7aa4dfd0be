"""Start streaming queries and backfill them from stored tables."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidymart.functions.names import ROW_NO
from tidymart.operators.frames import union_all
from tidymart.session import shuffle_partitions, temporary_settings
from tidymart.sources.batches import DEFAULT_BATCHES, split_into_batches
from tidymart.sources.files import exists, write_json_atomically, read_json
from tidymart.sources.tables import write_tables

ROWS_PER_STATE_PARTITION = 5_000_000
MIN_STATE_PARTITIONS = 4

_PROVIDER_CLASS_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State is unbounded without watermarks, so keep it on disk and use changelog checkpointing.
ROCKSDB_SETTINGS = {
    _PROVIDER_CLASS_KEY: _ROCKSDB_PROVIDER_CLASS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes the
    available data and terminates. ``state_partitions`` defaults to the session's shuffle partition count. It cannot
    be changed after the first run, so choose it based on the expected state size.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    default_conf = (
        ROCKSDB_SETTINGS
        if spark.conf.get(_PROVIDER_CLASS_KEY, _ROCKSDB_PROVIDER_CLASS)
        == _ROCKSDB_PROVIDER_CLASS
        else {}
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or shuffle_partitions(spark)
        )
    }
    with temporary_settings(spark, partition_conf, default_conf):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


def _fingerprint_tables(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the total row count and an order-independent checksum of the tables."""
    hashes_df = union_all(
        df.select(F.xxhash64(F.lit(name), "*").alias("hash"))
        for name, df in tables.items()
    )
    return (
        hashes_df.agg(F.count("*").alias("n_rows"), F.bit_xor("hash").alias("checksum"))
        .first()
        .asDict()
    )


def backfill(
    start_query: Callable[..., StreamingQuery],
    tables: Mapping[str, DataFrame],
    folder: str,
    n_batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    row_id: str = ROW_NO,
) -> None:
    """Replay stored tables through ``start_query``, which takes one stream per table followed by ``folder``.

    Batches are staged one at a time in ``folder/inbox``. The query runs to completion for each, so every batch
    after the first resumes from the checkpoint. By default, ``state_partitions`` is derived from the row count.

    Rerunning a backfill in the same directory resumes where the previous run stopped. Changing the input rows or
    ``n_batches`` raises ``ValueError``, because data that was already streamed cannot be rolled back.
    """
    spark = next(iter(tables.values())).sparkSession
    input_dir = f"{folder}/inbox"
    manifest = {"n_batches": n_batches, **_fingerprint_tables(tables)}
    if not exists(spark, f"{folder}/backfill.json"):
        write_json_atomically(spark, f"{folder}/backfill.json", manifest)
    elif (saved_manifest := read_json(spark, f"{folder}/backfill.json")) != manifest:
        mismatch = (
            "of other rows"
            if saved_manifest["n_batches"] == n_batches
            else f"that was cut into {saved_manifest['n_batches']} batches"
        )
        raise ValueError(
            f"{folder} holds a backfill {mismatch}; choose another output folder"
        )

    if state_partitions is None:
        state_partitions = max(
            math.ceil(manifest["n_rows"] / ROWS_PER_STATE_PARTITION),
            MIN_STATE_PARTITIONS,
        )
    batches = {
        name: split_into_batches(df, n_batches, row_id) for name, df in tables.items()
    }
    for batch_index in range(n_batches):
        marker_path = f"{folder}/delivered/{batch_index}.json"
        if not exists(spark, marker_path):
            write_tables(
                {
                    f"{name}/{batch_index}": batches[name][batch_index]
                    for name in tables
                },
                input_dir,
            )
            write_json_atomically(spark, marker_path, list(tables))
        streams = [
            spark.readStream.schema(df.schema).parquet(f"{input_dir}/{name}/*")
            for name, df in tables.items()
        ]
        start_query(
            *streams, folder, state_partitions=state_partitions
        ).awaitTermination()
