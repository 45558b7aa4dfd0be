"""Ingestion of partner files saved by spreadsheets and scripts.

Tolerates non-standard quoting, reordered columns, integers written as ``42.0`` and undeclared timestamp formats.

Jobs read the ``partner_files.parquet`` table, falling back to the ``partner_files`` directory. A file is tab-separated
if its first line contains a tab. Each job writes rejected files and their reasons to ``refused`` under ``output``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.missing import null_if_na_string
from tidymart.functions.names import ROW_NO
from tidymart.functions.numbers import parse_whole, truncate_text
from tidymart.functions.spellings import (
    COMMON_TIME_FORMATS,
    COMMON_DATE_FORMATS,
    infer_timestamp,
    resolve_timestamp,
)
from tidymart.functions.times import format_timestamp
from tidymart.layouts import INTEGER, TABLE_SCHEMAS, ORDER_TIMES, REVIEW_COMMENT_COLUMNS
from tidymart.operators.columns import derive_columns
from tidymart.operators.duplicates import distinct_rows, first_per_key
from tidymart.operators.frames import prepend_literals, union_named_tables
from tidymart.operators.joins import lookup, materialize_if_large
from tidymart.operators.missing import drop_incomplete, is_complete
from tidymart.operators.ordering import sort_rows
from tidymart.operators.time_formats import infer_day_month_order
from tidymart.operators.validation import DataError
from tidymart.plans.preparation.rules import first_reviews, filter_purchased_orders
from tidymart.session import run_concurrently
from tidymart.sources.deliveries import (
    PARTNERS,
    RECORD_ID,
    RecordPredicate,
    explode_records,
    load_split_files,
    get_rejected_files,
    materialize_validated_files,
    table_columns,
    get_file_rows,
    with_rejection_reason,
)
from tidymart.sources.parquet import materialize
from tidymart.sources.tables import ResultFolder

_UNREADABLE = {"no_header": "size(header) = 0", "overlong": "n_overlong > 0"}


def read_loose_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read each file as strings using its own header, returning one row per record and column.

    A quote inside an unquoted field, as in ``5" tv``, is treated as a literal. NA strings and the missing fields of
    short records become null. A file is rejected if it has no header, an unterminated quote or an overlong record.
    """
    files = materialize_validated_files(
        with_rejection_reason(
            load_split_files(spark, data_dir, source=PARTNERS), _UNREADABLE
        )
    )
    ResultFolder.for_job(spark, output, "loose_files").store(
        refused=get_rejected_files(files)
    )
    fields = explode_records(files, "header").select(
        "*", F.posexplode("header").alias("position", "column_name")
    )
    value = null_if_na_string("get(fields, position)").alias("value")
    return fields.select(*RECORD_ID, "position", "column_name", value)


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    col_names = ["record_no"]
    for position, field in enumerate(header):
        name = field or f"column_{position}"
        while name.lower() in map(str.lower, col_names):
            name = f"{name}_{position}"
        col_names.append(name)
    return col_names


def loose_table(spark: SparkSession, data_dir: str, file_id: int) -> DataFrame:
    """Return one file's records in file order, with ``record_no`` and a string column per header field.

    Empty or duplicate column names get a position suffix. Raises :class:`DataError` if the file is unknown or rejected.
    """
    file_df = with_rejection_reason(
        load_split_files(spark, data_dir, source=PARTNERS).where(
            F.col("file_id") == file_id
        ),
        _UNREADABLE,
    )
    header, reason = get_file_rows(file_df).select("header", "reason").first() or (
        [],
        "unknown",
    )
    if reason:
        raise DataError(f"File {file_id} cannot be read: {reason}")
    values = [
        null_if_na_string(f"get(fields, {position})") for position in range(len(header))
    ]
    return (
        explode_records(file_df)
        .select("record_no", *values)
        .toDF(*_deduplicate_column_names(header))
        .orderBy("record_no")
    )


def _validate_files(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    has_bad_score: RecordPredicate | None = None,
) -> DataFrame:
    """Load and validate the tables' files. A valid file must be readable and have all its table's columns, in any order."""
    files = load_split_files(spark, data_dir, tables, PARTNERS, has_bad_score)
    rejection_rules = _UNREADABLE | {"missing_columns": "size(absent) > 0"}
    if has_bad_score:
        rejection_rules["bad_score"] = "n_flagged > 0"
    return materialize_validated_files(
        with_rejection_reason(
            files.withColumn("absent", F.array_except(table_columns(), "header")),
            rejection_rules,
        )
    )


def _header_index(name: Column) -> Column:
    """Return the zero-based index of a column's first occurrence in the file header."""
    return F.array_position("header", name).cast("int") - 1


def _extract_valid_records(files: DataFrame, table: str) -> DataFrame:
    """Extract records from a table's valid files: ``row_no`` (file ID, record number), string columns and raw ``fields``."""
    col_names = TABLE_SCHEMAS[table].columns
    header_indices = F.transform(F.lit(col_names), _header_index)
    records = explode_records(
        files.where(F.col("table_name") == table).withColumn("places", header_indices),
        "places",
    )
    values = [
        null_if_na_string(f"get(fields, places[{index}])").alias(name)
        for index, name in enumerate(col_names)
    ]
    return records.select(F.struct(*RECORD_ID).alias(ROW_NO), *values, "fields")


def _with_record_id(df: DataFrame) -> DataFrame:
    return df.select(f"{ROW_NO}.*", "*").drop(ROW_NO)


def clean_resaved_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the complete, deduplicated product records from all valid files, comparing numbers by value.

    ``42``, ``42.0`` and ``4.2e1`` are equal. Records with an invalid integer, such as ``350.5``, are written to
    ``quarantine`` with their raw fields. Also writes the cleaned ``table`` and the per-step row counts in ``steps``.
    """
    files = _validate_files(spark, data_dir, ["products"])
    dtypes = TABLE_SCHEMAS["products"].types
    integer_cols = [name for name, dtype in dtypes.items() if dtype == INTEGER]
    records = _extract_valid_records(files, "products").withColumn(
        "numbers", F.transform(F.array(*integer_cols), parse_whole)
    )
    has_bad_number = F.size(F.array_compact("numbers")) < F.size(
        F.array_compact(F.array(*integer_cols))
    )
    parsed_numbers = {
        name: F.col("numbers")[index] for index, name in enumerate(integer_cols)
    }
    records = materialize(
        records.withColumns(
            {"fields": F.when(has_bad_number, F.col("fields")), **parsed_numbers}
        ).drop("numbers")
    )

    is_valid = F.col("fields").isNull()
    results = ResultFolder.for_job(spark, output, "resaved_products").store(
        table=_with_record_id(
            distinct_rows(drop_incomplete(records.where(is_valid).drop("fields")))
        ),
        quarantine=_with_record_id(records.where(~is_valid).select(ROW_NO, "fields")),
        refused=get_rejected_files(files),
    )
    rows_after_step = {
        "read": F.count("*"),
        "set_aside_bad_numbers": F.count_if(is_valid),
        "drop_incomplete": F.count_if(is_valid & is_complete(records, list(dtypes))),
        "drop_duplicates": F.lit(results["table"].count()).cast("bigint"),
    }
    counts = records.agg(F.array(*rows_after_step.values()).alias("n"))
    steps = counts.select(
        "n", F.posexplode(F.lit(list(rows_after_step))).alias("step_no", "step")
    )
    row_count_exprs = "n[greatest(step_no - 1, 0)] AS rows_in", "n[step_no] AS rows_out"
    results.store(steps=steps.selectExpr("step_no", "step", *row_count_exprs))
    return results["table"]


def _has_bad_score(fields: Column) -> Column:
    score = F.get(fields, _header_index(F.lit("review_score")))
    return (F.col("table_name") == "order_reviews") & truncate_text(score).isNull()


def _with_parse_candidates(records: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    candidates = F.transform(
        F.array(*time_cols),
        lambda text: infer_timestamp(text, COMMON_DATE_FORMATS, COMMON_TIME_FORMATS),
    )
    return materialize(
        records.drop("fields", *REVIEW_COMMENT_COLUMNS).withColumn(
            "readings", candidates
        )
    )


def _infer_day_month_orders(records: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    candidates = records.select(
        f"{ROW_NO}.file_id",
        *time_cols,
        F.posexplode("readings").alias("position", "reading"),
    )
    unpivot_exprs = {
        "column_name": F.lit(time_cols)[F.col("position")],
        "value": F.array(*time_cols)[F.col("position")],
    }
    return infer_day_month_order(
        candidates.withColumns(unpivot_exprs), ["file_id", "position", "column_name"]
    )


def _parse_time_columns(
    records: DataFrame, time_cols: Sequence[str], date_orders: DataFrame
) -> DataFrame:
    """Convert string columns to timestamps using the day/month order inferred for each file and column."""
    day_first_flags = F.sort_array(
        F.collect_list(F.struct("position", "is_day_first"))
    )["is_day_first"]
    flags_by_file = materialize_if_large(
        date_orders.groupBy("file_id").agg(day_first_flags.alias("is_day_first"))
    )
    joined = lookup(
        records.select("*", f"{ROW_NO}.file_id"), flags_by_file, "file_id", "inner"
    )
    timestamps = {
        name: resolve_timestamp(F.col("readings")[index], F.col("is_day_first")[index])
        for index, name in enumerate(time_cols)
    }
    return joined.withColumns(timestamps).drop("file_id", "readings", "is_day_first")


def clean_guessed_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean order and review files with undeclared timestamp formats and return their rows tagged with ``table_name``.

    Each timestamp column in each file is parsed day-first if more values parse that way, otherwise month-first. Orders
    are deduplicated on their raw strings and must have a purchase time; the first record is kept for each review ID.
    A non-numeric review score rejects the whole file. Writes ``shop_orders``, ``order_reviews`` (by descending score)
    and the ``times`` report.
    """
    time_cols_by_table = {
        name: TABLE_SCHEMAS[name].times for name in ("shop_orders", "order_reviews")
    }
    files = _validate_files(spark, data_dir, list(time_cols_by_table), _has_bad_score)
    records = run_concurrently(
        spark,
        lambda name: _with_parse_candidates(
            _extract_valid_records(files, name), time_cols_by_table[name]
        ),
        time_cols_by_table,
    )
    report = union_named_tables(
        {
            name: _infer_day_month_orders(records[name], time_cols_by_table[name])
            for name in time_cols_by_table
        }
    )
    results = ResultFolder.for_job(spark, output, "guessed_times").store(
        times=report, refused=get_rejected_files(files)
    )

    def parse_table_times(name: str, df: DataFrame) -> DataFrame:
        return _parse_time_columns(
            df,
            time_cols_by_table[name],
            results["times"].where(F.col("table_name") == name),
        )

    deduplicated_orders = first_per_key(
        records["shop_orders"], TABLE_SCHEMAS["shop_orders"].columns
    )
    orders = filter_purchased_orders(
        parse_table_times("shop_orders", deduplicated_orders)
    )
    reviews = parse_table_times(
        "order_reviews", first_reviews(records["order_reviews"])
    )
    reviews = reviews.withColumn("review_score", truncate_text(F.col("review_score")))
    results.store(
        shop_orders=_with_record_id(
            derive_columns(orders, ORDER_TIMES, format_timestamp)
        ),
        order_reviews=_with_record_id(
            sort_rows(reviews, "review_score", ascending=False)
        ),
    )
    cleaned_orders = results["shop_orders"].select(
        *RECORD_ID, *TABLE_SCHEMAS["shop_orders"].columns
    )
    cleaned_reviews = prepend_literals(
        results["order_reviews"], table_name="order_reviews"
    )
    return prepend_literals(cleaned_orders, table_name="shop_orders").unionByName(
        cleaned_reviews, allowMissingColumns=True
    )
