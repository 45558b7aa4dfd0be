"""End-to-end preparation pipeline for exported files of all eight table schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.functions.numbers import parse_decimal
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.frames import create_small_df
from tidymart.plans.preparation.ledger import RunLedger
from tidymart.plans.preparation.run import prepare_table
from tidymart.plans.preparation.table_jobs import Options
from tidymart.session import run_concurrently
from tidymart.sources.deliveries import (
    RECORD_ID,
    get_accepted_records,
    validate_files,
    load_split_files,
    get_rejected_files,
    materialize_validated_files,
    get_file_rows,
)
from tidymart.sources.tables import ResultFolder

_COUNTS = ("rows_in", "n_missing", "n_duplicates", "rows_out")
_OPTIONS = Options(strict_scores=False)


def _has_bad_score(fields: Column) -> Column:
    score = F.get(fields, TABLE_SCHEMAS["order_reviews"].columns.index("review_score"))
    return (F.col("table_name") == "order_reviews") & parse_decimal(score).isNull()


def prepare_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit or clean the records of all valid files, and return file and row counts per table.

    A header mismatch, an overlong record or a non-numeric review score rejects the whole file. A score that overflows
    64 bits becomes null and is listed in ``order_reviews/unusable_scores``. Records are kept and compared as strings;
    their ``row_no`` is a struct of file and position. ``output`` has the same layout as in
    :mod:`tidymart.plans.preparation.run`, and also lists the rejected files under ``refused``.
    """
    files = validate_files(
        load_split_files(spark, data_dir, is_flagged=_has_bad_score),
        bad_score="n_flagged > 0",
    )
    files = materialize_validated_files(files, partition_by="table_name")
    results = ResultFolder.for_job(spark, output, "prepared_exports")
    ledger = RunLedger(spark, results.path)
    run = ledger.start(TABLE_SCHEMAS)

    def process_table(name: str) -> tuple:
        records = get_accepted_records(files, name).select(
            F.struct(*RECORD_ID).alias(ROW_NO), *TABLE_SCHEMAS[name].columns
        )
        counts = prepare_table(
            name, records, ResultFolder(spark, f"{results.path}/{name}"), _OPTIONS
        )
        ledger.finish(run, name, counts)
        return name, *[counts[metric] for metric in _COUNTS]

    schema = "table_name string, " + ", ".join(f"{metric} bigint" for metric in _COUNTS)
    row_counts = create_small_df(
        spark, run_concurrently(spark, process_table, TABLE_SCHEMAS).values(), schema
    )
    files_by_table = get_file_rows(files).groupBy("table_name")
    file_counts = files_by_table.agg(
        F.count("*").alias("n_files"), F.count("reason").alias("n_refused")
    )
    summary = file_counts.join(row_counts, "table_name", "left").fillna(0)
    return results.store(refused=get_rejected_files(files), summary=summary)["summary"]
