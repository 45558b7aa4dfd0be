"""Load a folder of delivered files as rows, so that every file is either read or at least listed.

A file's target table is inferred from the name of an enclosing folder, then from a table name anywhere in its path,
then from its header columns, and defaults to ``unknown``. Spark skips files and folders whose names start with
``_`` or ``.``, so these have null ``content``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.delimited import parse_header, split_fields
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.joins import lookup
from tidymart.operators.ordering import with_offset
from tidymart.sources.files import get_qualified_uri, list_hidden_uris, list_input_uris
from tidymart.sources.lines import DelimitedLines
from tidymart.sources.parquet import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _normalize_uri(uri_column: str) -> Column:
    """Normalize the number of slashes after the URI scheme, which differs between listings and scans."""
    return F.regexp_replace(uri_column, r"\A([^:/]+):/+", "$1:/").alias("location")


def _file_metadata_columns(
    spark: SparkSession, folder: str, header: Column
) -> list[Column]:
    """Build ``file_id``, ``table_name``, ``file_name`` and ``received_at`` for the file at ``location``."""
    n_parent_segments = (
        len(
            [
                segment
                for segment in get_qualified_uri(spark, folder).split("/")
                if segment
            ]
        )
        - 1
    )
    path = F.regexp_replace("location", rf"\A(?:[^/]*/){{{n_parent_segments}}}", "/")
    tables = "|".join(TABLE_SCHEMAS)
    by_path = [
        F.nullif(F.regexp_extract(path, regex, 1), F.lit(""))
        for regex in (f".*/({tables})/", f".*({tables})")
    ]
    by_header = [
        F.when(
            F.size(F.array_except(F.lit(TABLE_SCHEMAS[name].columns), header)) == 0,
            name,
        )
        for name in TABLE_SCHEMAS
    ]
    return [
        F.col("file_id"),
        F.coalesce(*by_path, *by_header, F.lit("unknown")).alias("table_name"),
        F.expr(
            "url_decode(replace(substring_index(location, '/', -1), '+', '%2B')) AS file_name"
        ),
        F.expr("CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at"),
    ]


def _as_deliveries(files: DataFrame, folder: str) -> DataFrame:
    content = F.col("content").cast("string")
    return files.select(
        *_file_metadata_columns(files.sparkSession, folder, parse_header(content)),
        content,
    )


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def _select_with_location(files: DataFrame) -> DataFrame:
    return files.select(
        _normalize_uri("_metadata.file_path"), "modificationTime", "length", "content"
    )


def _find_skipped_files(scan: DataFrame, folder: str) -> DataFrame:
    """Return the empty and hidden files that a scan skips, with the columns of :func:`_select_with_location`."""
    listed_files = list_input_uris(scan).select(
        _normalize_uri("uri"), F.lit(b"").alias("content")
    )
    hidden_files = list_hidden_uris(scan.sparkSession, folder).select(
        _normalize_uri("uri"), F.lit(None).alias("content")
    )
    empty_files = listed_files.join(
        _select_with_location(scan).select("location"), "location", "left_anti"
    )
    return empty_files.union(hidden_files).selectExpr(
        "*", "timestamp(NULL) AS modificationTime", "0L AS length"
    )


class DeliveryFolder:
    """Recursive reader for a folder of delivered files. File IDs start at 1 and follow path order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        scan = _scan(spark, folder)
        self._files = _select_with_location(scan)
        listing = self._files.drop("content").unionByName(
            _find_skipped_files(scan, folder), allowMissingColumns=True
        )
        indexed_files = with_offset(
            materialize(listing).withColumn("one", F.lit(1)), [F.col("location")], "one"
        )
        self._listing = materialize(
            indexed_files.withColumn("file_id", F.col("offset") + 1).drop(
                "one", "offset"
            )
        )

    def deliveries(self, max_bytes: int | None = None) -> DataFrame:
        """Return one row per file with its full ``content``, excluding files larger than ``max_bytes`` if given."""
        files = (
            self._files
            if max_bytes is None
            else self._files.where(F.col("length") <= max_bytes)
        )
        non_empty_files = lookup(
            files, self._listing.select("location", "file_id"), "location", "inner"
        )
        return _as_deliveries(
            non_empty_files.unionByName(self._listing.where("length = 0")), self._folder
        )

    def large_files(self, max_bytes: int) -> tuple[DataFrame, DataFrame] | None:
        """Read files larger than ``max_bytes`` in parallel. Return ``(files, records)``, or None if there are none.

        File rows have ``separator``, ``header`` and ``is_cut_off`` instead of content. Record rows have ``file_id``,
        ``record_no`` (0 for the header), ``line_no`` within the file, ``text`` and ``fields``.
        """
        if self._listing.where(F.col("length") > max_bytes).isEmpty():
            return None
        scan = self._spark.read.text(
            self._folder, lineSep="\n", recursiveFileLookup=True
        )
        lines = DelimitedLines(scan.where(F.col("_metadata.file_size") > max_bytes))
        files = materialize(
            lines.files()
            .select("*", _normalize_uri("file_path"))
            .join(self._listing, "location")
        )
        records = lookup(
            lines.numbered_records(),
            files.select("file_start", "file_id"),
            "file_start",
            "inner",
        )
        fields = split_fields(F.col("text"), F.col("separator")).alias("fields")
        records = records.select(
            "file_id",
            "record_no",
            F.expr("line_no - file_start AS line_no"),
            "text",
            fields,
        )

        header = F.coalesce("fields", F.array()).alias("header")
        with_header = files.join(
            records.where("record_no = 0").select("file_id", "fields"),
            "file_id",
            "left",
        )
        metadata_columns = _file_metadata_columns(self._spark, self._folder, header)
        return (
            materialize(
                with_header.select(
                    *metadata_columns, "length", "separator", header, "is_cut_off"
                )
            ),
            records,
        )


def watch_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files arriving in a folder as deliveries, each identified by a hash of its path.

    Files must be moved in atomically, and each is read as one row. Use :func:`find_skipped_deliveries` to list the
    files that the stream skips.
    """
    # Override maxFileAge: by default Spark skips files more than a week older than the latest one it has seen.
    files = spark.readStream.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )
    return _as_deliveries(
        _select_with_location(files).withColumn("file_id", F.xxhash64("location")),
        folder,
    )


def find_skipped_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the empty and hidden files currently in a folder, which Spark's file source skips."""
    files = _find_skipped_files(_scan(spark, folder), folder)
    return _as_deliveries(files.withColumn("file_id", F.xxhash64("location")), folder)
