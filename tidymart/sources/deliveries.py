"""Parse and validate delivered files, each with its own separator, header and format errors.

A delivery is one row: ``file_id``, ``table_name``, ``file_name``, ``received_at`` and the full ``content``. It is
parsed and validated within that row, without a shuffle. Large files in a folder are instead read in parallel and
split into *chunks*, each holding a subset of the records along with the file-level statistics.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.delimited import (
    detect_separator,
    ends_inside_quotes,
    first_line_separator,
    split_fields,
    split_records,
    strip_byte_order_mark,
)
from tidymart.functions.missing import null_if_na_string
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.joins import lookup
from tidymart.sources.delivery_folders import DeliveryFolder
from tidymart.sources.files import exists
from tidymart.sources.parquet import materialize

EXPORTS = "export_files"
PARTNERS = "partner_files"
RECORD_ID = ["file_id", "record_no"]
WHOLE_FILE_BYTES = 16 << 20
RECORDS_PER_PART = 2000

RecordPredicate = Callable[[Column], Column]


def load_deliveries(
    spark: SparkSession, data_dir: str, source: str = EXPORTS
) -> DataFrame:
    """Load one row per delivered file from the table ``source.parquet``, falling back to the folder ``source``."""
    path = f"{data_dir}/{source}"
    if exists(spark, f"{path}.parquet"):
        return spark.read.parquet(f"{path}.parquet")
    return DeliveryFolder(spark, path).deliveries()


def table_columns() -> Column:
    """Return the expected data columns for a file's ``table_name``, or null for an unknown table."""
    cases = [
        f"""WHEN '{name}' THEN split('{",".join(schema.columns)}', ',')"""
        for name, schema in TABLE_SCHEMAS.items()
    ]
    return F.expr(f"CASE table_name {' '.join(cases)} END")


def _record_counts(is_flagged: RecordPredicate | None) -> dict[str, Column]:
    counts = {
        "n_records": F.expr("bigint(size(records))"),
        "n_short": F.expr(
            "bigint(size(filter(records, fields -> size(fields) < size(header))))"
        ),
        "n_overlong": F.expr(
            "bigint(size(filter(records, fields -> size(fields) > size(header))))"
        ),
    }
    return counts | (
        {"n_flagged": F.size(F.filter("records", is_flagged)).cast("bigint")}
        if is_flagged
        else {}
    )


def split_files(
    deliveries: DataFrame,
    source: str = EXPORTS,
    is_flagged: RecordPredicate | None = None,
) -> DataFrame:
    """Parse each delivery into a header and records, and add file-level statistics.

    Adds ``separator``, ``is_hidden``, ``is_cut_off`` (truncated inside quotes), ``digest`` (content hash), ``header``,
    ``header_ok`` (matches the table's columns), ``records`` (arrays of fields) and ``records_before`` (always 0).
    ``n_records`` counts all records, ``n_short`` and ``n_overlong`` those with fewer or more fields than the header,
    and ``n_flagged`` those matching ``is_flagged``, if given.
    """
    text = F.col("text")
    separator = F.col("separator")
    rows = F.transform(
        split_records(text, separator), lambda record: split_fields(record, separator)
    )
    return (
        deliveries.withColumn(
            "text", strip_byte_order_mark(F.expr("coalesce(content, '')"))
        )
        .withColumn(
            "separator",
            detect_separator(text) if source == EXPORTS else first_line_separator(text),
        )
        # The explode blocks predicate pushdown, which would re-parse the file for each downstream filter condition.
        .withColumn("rows", F.explode(F.array(rows)))
        .selectExpr(
            "*",
            "content IS NULL AS is_hidden",
            "sha2(content, 256) AS digest",
            "coalesce(get(rows, 0), array()) AS header",
            "slice(rows, 2, size(rows)) AS records",
            "0L AS records_before",
        )
        .withColumns(
            {
                "is_cut_off": ends_inside_quotes(text, separator),
                "header_ok": F.col("header").eqNullSafe(table_columns()),
                **_record_counts(is_flagged),
            }
        )
        .drop("text", "rows")
    )


def _split_large_files(
    files: DataFrame, records: DataFrame, is_flagged: RecordPredicate | None
) -> DataFrame:
    """Return large files as chunks in the :func:`split_files` schema, with ``records_before`` as the chunk offset."""
    chunk_offset = F.expr(
        f"greatest(record_no - 1, 0) DIV {RECORDS_PER_PART} * {RECORDS_PER_PART} AS records_before"
    )
    sorted_records = F.sort_array(
        F.collect_list(F.when(F.col("record_no") > 0, F.struct("record_no", "fields")))
    )["fields"]
    chunks = records.groupBy("file_id", chunk_offset).agg(
        sorted_records.alias("records"),
        F.bit_xor(F.xxhash64("line_no", "text")).alias("digest"),
    )
    chunks = materialize(chunks)
    counts = _record_counts(is_flagged)
    totals = lookup(
        chunks, files.select("file_id", "table_name", "header"), "file_id", "inner"
    ).groupBy("file_id")
    totals = totals.agg(
        F.bit_xor("digest").alias("digest"),
        *[F.sum(n).alias(name) for name, n in counts.items()],
    )
    file_columns = {
        "digest": F.expr("concat(length, ':', digest)"),
        "is_hidden": F.lit(False),
        "header_ok": F.col("header").eqNullSafe(table_columns()),
    }
    files = materialize(
        files.join(totals, "file_id", "left")
        .fillna(0, list(counts))
        .withColumns(file_columns)
        .drop("length")
    )
    files_without_records = files.where("digest IS NULL").selectExpr(
        "*", "array() AS records", "0L AS records_before"
    )
    return lookup(chunks.drop("digest"), files, "file_id", "inner").unionByName(
        files_without_records
    )


def load_split_files(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (),
    source: str = EXPORTS,
    is_flagged: RecordPredicate | None = None,
) -> DataFrame:
    """Load and parse files of any size from a table or folder, optionally filtered to ``tables``.

    The result has the :func:`split_files` schema without ``content``.
    """
    path = f"{data_dir}/{source}"
    if exists(spark, f"{path}.parquet"):
        files = split_files(
            spark.read.parquet(f"{path}.parquet"), source, is_flagged
        ).drop("content")
    else:
        folder = DeliveryFolder(spark, path)
        files = split_files(
            folder.deliveries(WHOLE_FILE_BYTES), source, is_flagged
        ).drop("content")
        if large_files := folder.large_files(WHOLE_FILE_BYTES):
            files = files.unionByName(_split_large_files(*large_files, is_flagged))
    return files.where(F.col("table_name").isin(*tables)) if tables else files


def with_rejection_reason(files: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a rejection ``reason``: the first match of ``hidden``, ``cut_off`` and the SQL ``rules``, or null."""
    conditions = {"hidden": "is_hidden", "cut_off": "is_cut_off", **rules}
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return files.withColumn("reason", F.expr(f"CASE {cases} END"))


def validate_files(files: DataFrame, **extra_rules: str) -> DataFrame:
    """Apply :func:`with_rejection_reason`, requiring an exact header match and no records with extra fields."""
    return with_rejection_reason(
        files,
        {"bad_header": "NOT header_ok", "overlong": "n_overlong > 0", **extra_rules},
    )


def materialize_validated_files(
    validated_files: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Materialize validated files so that a job with several outputs parses each file only once."""
    exprs = (
        "file_id",
        "file_name",
        "reason",
        "header",
        "records_before",
        "if(reason IS NULL, records, NULL) AS records",
    )
    return materialize(validated_files.selectExpr(*exprs, "table_name"), partition_by)


def get_file_rows(files: DataFrame) -> DataFrame:
    """Return one row per parsed file by keeping only its first chunk."""
    return files.where("records_before = 0")


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their rejection reason."""
    return (
        get_file_rows(validated_files)
        .where("reason IS NOT NULL")
        .select("file_id", "table_name", "file_name", "reason")
    )


def explode_records(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed files into one row per record.

    Returns ``file_id``, ``record_no`` (1-based), ``fields``, ``is_overlong`` and any ``extra_columns``.
    """
    records = files.select("*", F.posexplode("records").alias("index", "fields"))
    record_no = "records_before + index + 1 AS record_no"
    return records.selectExpr(
        "file_id",
        record_no,
        "fields",
        "size(fields) > size(header) AS is_overlong",
        *extra_columns,
    )


def map_fields_to_columns(table: str) -> dict[str, Column]:
    """Map a record's ``fields`` to the table's columns as strings. NA strings and missing fields become null."""
    return {
        name: null_if_na_string(f"get(fields, {index})")
        for index, name in enumerate(TABLE_SCHEMAS[table].columns)
    }


def get_accepted_records(validated_files: DataFrame, table: str) -> DataFrame:
    """Return the records of a table's accepted files as ``file_id``, ``record_no`` and string data columns."""
    accepted_files = validated_files.where(
        (F.col("table_name") == table) & F.col("reason").isNull()
    )
    return (
        explode_records(accepted_files)
        .withColumns(map_fields_to_columns(table))
        .drop("fields", "is_overlong")
    )
