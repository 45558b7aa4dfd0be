"""Read and write tables as CSV or TSV files with a header.

Spark's CSV source does not read delivered files losslessly. It drops a tab-separated record whose fields are all
empty, converts a quoted CRLF to LF, and reads each file in a single task in multiline mode.
:func:`read_delimited` therefore reads its records through :mod:`.lines`.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.delimited import SEPARATORS, split_fields
from tidymart.functions.missing import null_if_na_string
from tidymart.functions.names import ROW_NO, column
from tidymart.operators.inference import apply_types, infer_types
from tidymart.operators.validation import DataError
from tidymart.sources.files import require_replaceable
from tidymart.sources.lines import DelimitedLines

log = logging.getLogger(__name__)


def _read_header(
    records: DataFrame, first_lines_match: bool, path: str
) -> tuple[str, list[str]]:
    """Return the separator and column names shared by all files. If single-line headers match, read only one."""
    header = F.struct(
        "separator", split_fields(F.col("text"), F.col("separator")).alias("names")
    ).alias("header")
    headers = records.where("is_header").select(header)
    min_header = max_header = (headers.first() or [None])[0]
    if min_header is None:
        raise DataError(f"{path} holds no header")
    if not first_lines_match or any("\n" in name for name in min_header.names):
        min_header, max_header = headers.agg(F.min("header"), F.max("header")).first()
    if min_header != max_header:
        raise DataError(
            f"The files of {path} differ in their headers: {min_header.asDict()} and {max_header.asDict()}"
        )
    if len(min_header.names) == 1:
        log.warning(
            "%s reads as the single column %r; is the separator right?",
            path,
            min_header.names[0],
        )
    return min_header.separator, min_header.names


def _require_row_numbers(df: DataFrame, path: str) -> None:
    """Raise if the files' own ``row_no`` column has nulls or duplicates, since it must define the row order."""
    violations = (
        df.groupBy(ROW_NO).count().where((F.col("count") > 1) | F.col(ROW_NO).isNull())
    )
    if first_violation := violations.orderBy(ROW_NO).first():
        raise DataError(
            f"{path} has a {ROW_NO} that is missing or repeated: {first_violation[ROW_NO]}"
        )


def read_fields(
    spark: SparkSession, path: str, separator: str | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the records as ``row_no`` plus positionally named string columns, along with the header names."""
    if separator is not None and separator not in SEPARATORS.values():
        raise ValueError(f"The separator must be a comma or a tab, not {separator!r}")
    lines = DelimitedLines(spark.read.text(path, lineSep="\n"), separator)
    if lines.spans_lines and (
        file := lines.files().where("is_cut_off").agg(F.min("file_path")).first()[0]
    ):
        raise DataError(f"{file} has a quote that is never closed")
    records = lines.records()
    separator, names = _read_header(records, lines.start_alike, path)

    # Unquoting needs a higher-order function, which would split the scan's whole-stage codegen into three parts.
    fields = (
        split_fields(F.col("text"), F.lit(separator))
        if lines.has_quotes
        else F.split("text", separator)
    )
    parsed = records.where("NOT is_header").withColumn("fields", fields)
    error_message = F.format_string(
        f"The record in line %d has more than {len(names)} fields", F.col("line_no") + 1
    )
    validated_fields = F.when(
        F.size("fields") > len(names), F.raise_error(error_message)
    ).otherwise(F.col("fields"))
    # The generator blocks predicate pushdown, so later filters do not repeat the split for each column they test.
    parsed = parsed.select(
        F.col("line_no").alias(ROW_NO),
        F.explode(F.array(validated_fields)).alias("fields"),
    )
    values = [
        null_if_na_string(f"get(fields, {i})").alias(f"column_{i}")
        for i in range(len(names))
    ]
    return parsed.select(ROW_NO, *values), names


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str | None = None,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a UTF-8 file, or a directory or glob of files with the same header, preserving file order.

    ``row_no`` is the zero-based line number on which a record starts, counted across files in path order.
    An existing ``row_no`` column is kept and must be non-null and unique. ``separator`` defaults to a tab if the
    first line contains one, otherwise a comma. A quote opens a quoted field only as the field's first character.
    NA strings and the absent fields of short records become null; a record with too many fields fails the query.
    Columns listed in ``types`` are cast and the rest remain strings; if ``types`` is omitted, all types are inferred.
    """
    fields, names = read_fields(spark, path, separator)
    if len({name.lower() for name in names}) < len(names):
        raise DataError(f"The header of {path} names a column twice: {names}")
    if ROW_NO in names:
        df = apply_types(fields.drop(ROW_NO).toDF(*names), {ROW_NO: "bigint"})
        _require_row_numbers(df, path)
    else:
        df = fields.toDF(ROW_NO, *names)
    if types is None:
        return infer_types(df)
    return apply_types(
        df,
        {
            name: dtype
            for name, dtype in types.items()
            if name in names and name != ROW_NO
        },
    )


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read comma-separated files with :func:`read_delimited`."""
    return read_delimited(spark, path, ",", types)


def read_tsv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read tab-separated files with :func:`read_delimited`, regardless of file extension."""
    return read_delimited(spark, path, "\t", types)


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> DataFrame:
    """Overwrite ``path`` with ``df`` as delimited files, each with a header, and return the data read back.

    Nulls are written as empty fields, quotes are doubled, and whitespace is preserved. In a single-column table,
    null is written as ``""`` because an empty line would be skipped on read. Records end in LF and each file is one
    task's output, so Spark's built-in CSV source can read them back losslessly and in parallel.
    """
    dialect = {
        "header": True,
        "sep": separator,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    require_replaceable(df.sparkSession, path)
    string_casts = {
        name: column(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    if len(df.columns) == 1:
        string_casts = {
            name: F.coalesce(column(name).cast("string"), F.lit(""))
            for name in df.columns
        }
    df.withColumns(string_casts).write.mode("overwrite").options(
        **dialect, quoteAll=len(df.columns) == 1
    ).csv(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**dialect, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
