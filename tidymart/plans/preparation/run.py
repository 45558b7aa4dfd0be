"""Resumable pipeline that audits or cleans any of the eight tables and writes the results.

The output folder contains ``summary`` and, for each table, ``<table>/table`` alongside its reports.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.times import STANDARD_FORMATS
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.frames import (
    prepend_literals,
    create_small_df,
    union_named_tables,
)
from tidymart.plans.preparation.ledger import RunLedger
from tidymart.plans.preparation.table_jobs import (
    Options,
    require_job_columns,
    require_known_tables,
    run_table_job,
)
from tidymart.session import run_concurrently
from tidymart.sources.files import get_file_fingerprint, resolve_output_folder
from tidymart.sources.parquet import write_table
from tidymart.sources.tables import ResultFolder, find_table, read_table

log = logging.getLogger(__name__)

SUMMARY_COUNTS = ("rows_in", "rows_out", "n_missing", "n_duplicates")


class StopRun(Exception):
    """Raised by an ``on_stored`` callback to abort its table's job before commit, for example on a timeout."""


class IncompleteTableError(RuntimeError):
    """Raised when a table's latest run did not complete, so its output may be partial or stale."""


def prepare_table(
    name: str, raw_df: DataFrame, results: ResultFolder, options: Options = Options()
) -> dict[str, int]:
    """Run a table's job and return its summary counts. Audit-only tables are written unchanged."""
    run_table_job(name, raw_df, results, options, with_counts=True)
    if "table" not in results:
        results.store(table=raw_df)
    counts = results["counts"].first()
    return {
        "rows_in": counts.n_rows,
        "rows_out": results["table"].count(),
        "n_missing": counts.n_missing,
        "n_duplicates": counts.n_duplicates,
    }


def _log_progress(table: str, stored: list[str]) -> None:
    log.info("%s: stored %s", table, ", ".join(stored))


def prepare_tables(
    spark: SparkSession,
    inputs: Mapping[str, str],
    output: str,
    *,
    file_format: str | None = None,
    time_formats: Sequence[str] = STANDARD_FORMATS,
    guess_times: bool = False,
    whole_layout: bool = True,
    resume: bool = False,
    on_stored: Callable[[str, list[str]], None] = _log_progress,
) -> DataFrame:
    """Prepare the tables in ``inputs`` (table name to path) concurrently, then write and return the summary.

    ``file_format`` is ``parquet``, ``csv`` or ``tsv``; by default it is detected per input. See
    :class:`.table_jobs.Options` for ``time_formats``, ``guess_times`` and ``whole_layout``.

    A rerun overwrites earlier results. With ``resume``, completed tables are skipped if their input files and options
    are unchanged. An unreadable input or a missing column fails the run before anything is written. A later failure
    in one table does not stop the others; its error is raised once they finish.

    ``on_stored`` is called with the table name and the result names after each write.
    """
    require_known_tables(list(inputs))
    ledger = RunLedger(spark, output)
    options = Options(tuple(time_formats), guess_times, whole_layout=whole_layout)
    fingerprints = run_concurrently(
        spark, lambda name: get_file_fingerprint(spark, inputs[name]), inputs
    )
    signatures = {
        name: [path, fingerprints[name], file_format, repr(options)]
        for name, path in inputs.items()
    }
    pending = [
        name
        for name in inputs
        if not resume or (ledger.finished(name) or {}).get("recipe") != signatures[name]
    ]

    def read_and_validate(name: str) -> DataFrame:
        raw_df = read_table(spark, inputs[name], name, file_format)
        require_job_columns(name, raw_df, options)
        return raw_df

    raw_tables = run_concurrently(spark, read_and_validate, pending)
    run_id = ledger.start(pending)

    def prepare_and_commit(name: str) -> None:
        results = ResultFolder(spark, f"{output}/{name}", partial(on_stored, name))
        counts = prepare_table(name, raw_tables[name], results, options)
        ledger.finish(run_id, name, {"recipe": signatures[name], **counts})

    run_concurrently(spark, prepare_and_commit, pending)
    entries = {name: ledger.finished(name) for name in inputs}
    summary = [
        (name, *[entry[metric] for metric in SUMMARY_COUNTS])
        for name, entry in entries.items()
    ]
    schema = "table_name string, " + ", ".join(
        f"{metric} bigint" for metric in SUMMARY_COUNTS
    )
    return write_table(create_small_df(spark, summary, schema), f"{output}/summary")


def read_prepared(
    spark: SparkSession, output: str, table: str, result: str = "table"
) -> DataFrame:
    """Read a prepared table or one of its reports. Raise :class:`IncompleteTableError` if it is uncommitted."""
    if RunLedger(spark, output).finished(table) is None:
        raise IncompleteTableError(f"{table} is not finished in {output}")
    return spark.read.parquet(f"{output}/{table}/{result}")


def find_inputs(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(TABLE_SCHEMAS)
) -> dict[str, str]:
    """Return the input path of each requested record table in ``data_dir``."""
    require_known_tables(tables)
    return {name: find_table(spark, data_dir, name) for name in tables}


def prepare_all(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tables: Sequence[str] = tuple(TABLE_SCHEMAS),
) -> DataFrame:
    """Prepare the tables in ``data_dir``.

    Return each table's input and output row counts, plus the missing value and duplicate counts of its input.
    """
    return prepare_tables(
        spark,
        find_inputs(spark, data_dir, tables),
        resolve_output_folder(spark, output, "prepared"),
    )


def prepared_status(spark: SparkSession, output: str) -> DataFrame:
    """Return ``finished_in_run`` and the stored ``n_rows`` per record table; both are null for incomplete tables."""
    ledger = RunLedger(spark, output)

    def get_status(name: str) -> DataFrame:
        entry = ledger.finished(name)
        if entry is None:
            return create_small_df(
                spark, [(None, None)], "finished_in_run int, n_rows bigint"
            )
        row_count_df = read_prepared(spark, output, name).agg(
            F.count("*").alias("n_rows")
        )
        return prepend_literals(row_count_df, finished_in_run=entry["run"])

    return union_named_tables(run_concurrently(spark, get_status, TABLE_SCHEMAS))


def prepare_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interrupted: Sequence[str] = ("shop_orders", "order_reviews"),
) -> DataFrame:
    """Simulate failure recovery: abort a run with the ``interrupted`` tables partially written, then resume it.

    Return :func:`prepared_status`, which shows the run that produced each table's results.
    """
    inputs = find_inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output, "prepared")

    def inject_failure(table: str, stored: list[str]) -> None:
        if table in interrupted:
            raise StopRun(f"{table} was stopped after storing {stored}")

    with suppress(StopRun):
        prepare_tables(spark, inputs, folder, on_stored=inject_failure)
    prepare_tables(spark, inputs, folder, resume=True)
    return prepared_status(spark, folder)
