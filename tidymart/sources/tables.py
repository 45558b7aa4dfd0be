"""Read marketplace tables from a directory and write named job results."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO, columns
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.joins import lookup
from tidymart.operators.missing import normalize_missing, require_values
from tidymart.operators.ordering import with_offset
from tidymart.session import run_concurrently
from tidymart.sources.delimited import read_delimited, read_fields, write_delimited
from tidymart.sources.files import exists, resolve_output_folder
from tidymart.sources.parquet import write_table

FORMATS = ("parquet", "csv", "tsv")

_SEPARATOR_BY_FORMAT = {"csv": ",", "tsv": "\t"}


def _require_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"Unknown format {file_format!r}; the formats are {FORMATS}")


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the ``name.parquet``, ``name.csv`` or ``name.tsv`` file or directory in ``data_dir``."""
    for extension in FORMATS:
        path = f"{data_dir}/{name}.{extension}"
        if exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{data_dir} holds no table {name} in any of the formats {FORMATS}"
    )


def _with_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Prepend a 1-based ``row_no`` column to a Parquet scan, numbering rows across files in path order."""
    indexed_df = scan_df.withColumns(
        {
            "__file": F.col("_metadata.file_path"),
            "__index": F.col("_metadata.row_index"),
        }
    )
    file_counts_df = indexed_df.groupBy("__file").agg(F.count("*").alias("__size"))
    offsets_df = with_offset(file_counts_df, [F.col("__file")], "__size", "__offset")
    row_no = F.expr("__offset + __index + 1").alias(ROW_NO)
    return lookup(indexed_df, offsets_df, "__file", "inner").select(
        row_no, *columns(scan_df.columns)
    )


def _is_parquet(path: str, file_format: str | None = None) -> bool:
    return file_format == "parquet" or (
        file_format is None and path.rstrip("/").endswith(".parquet")
    )


def read_table(
    spark: SparkSession, path: str, name: str, file_format: str | None = None
) -> DataFrame:
    """Read a raw table from ``path``.

    Tables in ``TABLE_SCHEMAS`` get a ``row_no`` if they lack one, and use their schema's types for delimited files.
    If ``file_format`` is omitted, a path ending in ``.parquet`` is read as Parquet. Any other path is read as
    delimited text, with the separator inferred from the header.
    """
    if file_format is not None:
        _require_format(file_format)
    if _is_parquet(path, file_format):
        df = spark.read.parquet(path)
        return (
            _with_row_numbers(df)
            if name in TABLE_SCHEMAS and ROW_NO not in df.columns
            else df
        )
    return read_delimited(
        spark,
        path,
        _SEPARATOR_BY_FORMAT.get(file_format),
        TABLE_SCHEMAS[name].types if name in TABLE_SCHEMAS else {},
    )


def load_by_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load only a table's stored columns, renamed by position to ``column_0``, ``column_1`` and so on."""
    path = find_table(spark, data_dir, name)
    df = (
        spark.read.parquet(path)
        if _is_parquet(path)
        else read_fields(spark, path)[0].drop(ROW_NO)
    )
    return df.toDF(*[f"column_{position}" for position in range(len(df.columns))])


def load_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from ``data_dir`` without normalization."""
    return read_table(spark, find_table(spark, data_dir, name), name)


def load(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Load a table, normalize missing values to null and drop rows missing a value in any ``required`` column.

    The filter is also applied before normalization so that null checks can be pushed down to the scan.
    """
    df = load_raw(spark, data_dir, name)
    return (
        require_values(normalize_missing(require_values(df, required)), required)
        if required
        else normalize_missing(df)
    )


def load_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = TABLE_SCHEMAS
) -> dict[str, DataFrame]:
    """Load tables concurrently with :func:`load`, defaulting to the eight tables in ``TABLE_SCHEMAS``."""
    return run_concurrently(spark, lambda name: load(spark, data_dir, name), names)


def load_columns(
    spark: SparkSession, data_dir: str, columns_by_table: Mapping[str, Iterable[str]]
) -> dict[str, DataFrame]:
    """Load tables with :func:`load` and select the requested columns from each."""
    return {
        name: df.select(*columns_by_table[name])
        for name, df in load_tables(spark, data_dir, columns_by_table).items()
    }


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write each table to ``folder/<name>``, overwriting existing data, and return DataFrames that read the output."""
    _require_format(file_format)
    if not tables:
        return {}

    def write(name: str) -> DataFrame:
        if file_format == "parquet":
            return write_table(tables[name], f"{folder}/{name}")
        return write_delimited(
            tables[name], f"{folder}/{name}", _SEPARATOR_BY_FORMAT[file_format]
        )

    return run_concurrently(next(iter(tables.values())).sparkSession, write, tables)


class ResultFolder:
    """Output directory for a job's named tables and reports. Stored results are read back rather than recomputed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_stored: Callable[[list[str]], None] | None = None,
    ):
        self.path = path
        self._spark, self._on_stored = spark, on_stored
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def for_job(
        cls, spark: SparkSession, output: str | None, job_name: str
    ) -> "ResultFolder":
        """Create a result folder at ``output``, defaulting to a new directory named after the job."""
        return cls(spark, resolve_output_folder(spark, output, job_name))

    def store(self, **tables: DataFrame | Callable[[], DataFrame]) -> "ResultFolder":
        """Write the tables concurrently, overwriting existing tables with the same names.

        If building a table triggers Spark jobs, pass it as a callable to avoid blocking the other writes.
        """

        def write(name: str) -> DataFrame:
            table = tables[name]
            return write_table(
                table if isinstance(table, DataFrame) else table(),
                f"{self.path}/{name}",
            )

        self._stored |= run_concurrently(self._spark, write, tables)
        if self._on_stored:
            self._on_stored(list(tables))
        return self

    def __contains__(self, name: str) -> bool:
        return name in self._stored

    def __getitem__(self, name: str) -> DataFrame:
        return self._stored[name]


def store_result(df: DataFrame, output: str | None, job_name: str) -> DataFrame:
    """Write a job's single result to ``table`` in its output directory and return a DataFrame that reads it back."""
    return ResultFolder.for_job(df.sparkSession, output, job_name).store(table=df)[
        "table"
    ]
