"""Streaming ingestion of export files with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidymart.functions.missing import NA_VALUES
from tidymart.sources.batches import DEFAULT_BATCHES
from tidymart.sources.deliveries import (
    get_accepted_records,
    validate_files,
    load_deliveries,
    split_files,
)
from tidymart.sources.delivery_folders import (
    find_skipped_deliveries,
    watch_delivery_folder,
)
from tidymart.sources.files import Scratch, resolve_output_folder
from tidymart.sources.parquet import materialize, write_table
from tidymart.sources.tables import write_tables
from tidymart.streaming.runtime import backfill, start


def _build_ledger_entries(files_df: DataFrame) -> DataFrame:
    is_loaded = F.col("reason").isNull()
    n_records = F.col("n_records")
    n_non_missing = F.size(
        F.filter(F.flatten("records"), lambda field: ~field.isin(*NA_VALUES))
    )
    return files_df.select(
        "file_id",
        "table_name",
        F.coalesce("reason", F.lit("loaded")).alias("status"),
        F.when(is_loaded, n_records).otherwise(0).alias("n_stored"),
        F.when(is_loaded, n_records * F.size("header") - n_non_missing)
        .otherwise(0)
        .alias("n_missing"),
    )


def ingest_batch(deliveries: DataFrame, batch_id: int, folder: str) -> None:
    """Write accepted records to ``tables/<name>`` and rejected files to ``quarantine``, then write the ``ledger``.

    All output is partitioned by ``batch_id``, so a retried micro-batch overwrites its own partitions.
    """
    validated_df = validate_files(split_files(deliveries)).withColumn(
        "content", F.expr("if(reason IS NULL, NULL, content)")
    )
    partition = f"batch_id={batch_id}"
    with Scratch(deliveries.sparkSession):
        files_df = materialize(validated_df.drop("digest"), partition_by="table_name")
        loaded_tables = (
            files_df.where("reason IS NULL").agg(F.collect_set("table_name")).first()[0]
        )
        outputs = {
            f"tables/{name}/{partition}": get_accepted_records(files_df, name)
            for name in loaded_tables
        }
        outputs[f"quarantine/{partition}"] = files_df.where(
            "reason IS NOT NULL"
        ).select(*deliveries.columns, "reason")
        write_tables(outputs, folder)
        write_table(_build_ledger_entries(files_df), f"{folder}/ledger/{partition}")


def start_export_ingest(
    deliveries: DataFrame,
    folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run :func:`ingest_batch` on a stream of deliveries, such as one returned by ``watch_delivery_folder``."""
    writer = deliveries.writeStream.foreachBatch(partial(ingest_batch, folder=folder))
    return start(deliveries.sparkSession, writer, folder, interval, state_partitions)


def start_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run :func:`ingest_batch` on new files in ``input_dir``, also recording empty and hidden files in the ledger."""

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        batch_spark = deliveries.sparkSession
        skipped_df = find_skipped_deliveries(batch_spark, input_dir)
        if batch_id:
            ledger_df = batch_spark.read.parquet(f"{folder}/ledger").where(
                F.col("batch_id") < batch_id
            )
            skipped_df = skipped_df.join(
                ledger_df.where("status != 'loaded'"), "file_id", "left_anti"
            )
        ingest_batch(deliveries.unionByName(skipped_df), batch_id, folder)

    writer = watch_delivery_folder(spark, input_dir).writeStream.foreachBatch(
        process_batch
    )
    return start(spark, writer, folder, interval, state_partitions)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill :func:`start_export_ingest` from ``data_dir`` and return the ledger of per-file statuses and counts."""
    folder = resolve_output_folder(spark, output, "export_stream")
    deliveries = {"export_files": load_deliveries(spark, data_dir)}
    backfill(start_export_ingest, deliveries, folder, n_batches, row_id="file_id")
    return spark.read.parquet(f"{folder}/ledger").drop("batch_id")
