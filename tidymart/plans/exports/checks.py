"""Pre-load checks on delivered files: structure, column types and review scores."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.missing import null_if_na_string
from tidymart.functions.numbers import truncate_text
from tidymart.operators.inference import infer_types, inferred_type
from tidymart.operators.joins import lookup
from tidymart.operators.validation import DataError
from tidymart.sources.deliveries import (
    RECORD_ID,
    explode_records,
    load_split_files,
    map_fields_to_columns,
    get_rejected_files,
    split_files,
    materialize_validated_files,
    get_file_rows,
    with_rejection_reason,
)
from tidymart.sources.parquet import materialize
from tidymart.sources.tables import ResultFolder

log = logging.getLogger(__name__)


def check_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's separator, header validity, ragged record counts and the earlier file it duplicates, if any.

    Logs a warning if any file parses as a single column, which suggests a different separator. Files are compared
    by SHA-256 digest to avoid shuffling their contents.
    """
    file_stats = materialize(
        get_file_rows(load_split_files(spark, data_dir)).select(
            "file_id",
            F.when(F.col("separator") == "\t", "tab")
            .otherwise("comma")
            .alias("separator"),
            F.size("header").alias("n_columns"),
            "header_ok",
            "n_records",
            "n_short",
            "n_overlong",
            "table_name",
            "digest",
        )
    )
    n_single_column, first_file_id = (
        file_stats.where("n_columns = 1").agg(F.count("*"), F.min("file_id")).first()
    )
    if n_single_column:
        log.warning(
            "%d file(s) read as a single column, first file %d; check their separator",
            n_single_column,
            first_file_id,
        )

    content_keys = ["table_name", "digest"]
    originals = file_stats.groupBy(*content_keys).agg(
        F.min("file_id").alias("repeat_of")
    )
    joined = lookup(file_stats, originals, content_keys).drop(*content_keys)
    return joined.withColumn("repeat_of", F.nullif("repeat_of", "file_id"))


def infer_export_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer the data type and count the non-null values of each column in each file.

    Each file is read with its own header to expose schema differences. Files with overlong records are skipped
    because their fields cannot be mapped to columns. If ``output`` is set, all files that produce no rows are
    listed there in ``refused``.
    """
    files = with_rejection_reason(
        load_split_files(spark, data_dir),
        {"no_header": "size(header) = 0", "overlong": "n_overlong > 0"},
    )
    if output:
        files = materialize_validated_files(files)
        ResultFolder(spark, output).store(refused=get_rejected_files(files))
    fields = (
        files.where("reason IS NULL")
        .select("file_id", "header", F.explode_outer("records").alias("fields"))
        .select(
            "file_id", "fields", F.posexplode("header").alias("position", "column_name")
        )
        .withColumn("text", null_if_na_string("get(fields, position)"))
    )
    return fields.groupBy("file_id", "position", "column_name").agg(
        inferred_type(F.col("text")).alias("data_type"),
        F.count("text").alias("n_present"),
    )


def read_with_inferred_types(deliveries: DataFrame, file_id: int) -> DataFrame:
    """Read one file using its own header and cast its columns to the types that :func:`infer_export_types` reports."""
    file_df = split_files(deliveries.where(F.col("file_id") == file_id))
    metadata = file_df.select("header", "n_overlong").first()
    if metadata is None or not metadata.header or metadata.n_overlong:
        raise DataError(
            f"File {file_id} is unknown, empty or holds records with more fields than its header"
        )
    values = [
        F.get("fields", position).alias(name)
        for position, name in enumerate(metadata.header)
    ]
    return infer_types(explode_records(file_df).select("record_no", *values))


def validate_review_scores(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each delivered review's raw and integer score, with any ``problem`` that would make cleaning fail.

    If ``strict`` is set, raise a :class:`DataError` identifying the file and record of the first problem.
    """
    files = load_split_files(spark, data_dir, ["order_reviews"]).where("header_ok")
    records = explode_records(files).withColumn(
        "score_text", map_fields_to_columns("order_reviews")["review_score"]
    )
    records = records.withColumn(
        "review_score",
        F.when(~F.col("is_overlong"), truncate_text(F.col("score_text"))),
    )
    problem = (
        F.when(F.col("is_overlong"), "overlong")
        .when(F.col("score_text").isNull(), "missing")
        .when(F.col("review_score").isNull(), "not_a_number")
    )
    scores = records.select(
        *RECORD_ID, "score_text", "review_score", problem.alias("problem")
    )
    if strict and (
        invalid := scores.where("problem IS NOT NULL").orderBy(*RECORD_ID).first()
    ):
        raise DataError(
            f"File {invalid.file_id}, record {invalid.record_no}: score {invalid.score_text!r} is {invalid.problem}"
        )
    return scores
