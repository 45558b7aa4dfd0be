"""Jobs that load delivered files into tables. Each job lists rejected files in ``refused`` under ``output``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.numbers import PARSERS, parse_decimal
from tidymart.layouts import DECIMAL, INTEGER, TABLE_SCHEMAS
from tidymart.operators.columns import replace_columns
from tidymart.sources.deliveries import (
    RECORD_ID,
    get_accepted_records,
    explode_records,
    validate_files,
    load_split_files,
    map_fields_to_columns,
    get_rejected_files,
    materialize_validated_files,
    with_rejection_reason,
)
from tidymart.sources.tables import ResultFolder


def _read_exports(
    spark: SparkSession, data_dir: str, table: str, output: str | None
) -> DataFrame:
    files = materialize_validated_files(
        validate_files(load_split_files(spark, data_dir, [table]))
    )
    ResultFolder.for_job(spark, output, f"{table}_exports").store(
        refused=get_rejected_files(files)
    )
    return get_accepted_records(files, table)


def read_order_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all order files as strings, rejecting any file with an invalid header or an overlong record."""
    return _read_exports(spark, data_dir, "shop_orders", output)


def read_review_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all accepted review files, preserving comments. Non-numeric scores become null."""
    return replace_columns(
        _read_exports(spark, data_dir, "order_reviews", output),
        ["review_score"],
        parse_decimal,
    )


def _has_unparseable_value(dtypes: Mapping[str, str], dtype: str) -> Column:
    raw_values = F.array(*[name for name in dtypes if dtypes[name] == dtype]).cast(
        "array<string>"
    )
    return F.exists(
        raw_values, lambda text: text.isNotNull() & PARSERS[dtype](text).isNull()
    )


def typed_records(files: DataFrame, table: str) -> DataFrame:
    """Cast records from split files to the table schema, with a ``status`` of ``loaded``, ``overlong`` or ``bad_number``."""
    dtypes = TABLE_SCHEMAS[table].types
    parsed_numbers = {
        name: PARSERS[dtype](F.col(name))
        for name, dtype in dtypes.items()
        if dtype in PARSERS
    }
    has_bad_number = _has_unparseable_value(dtypes, INTEGER) | _has_unparseable_value(
        dtypes, DECIMAL
    )
    status = (
        F.when(F.col("is_overlong"), "overlong")
        .when(has_bad_number, "bad_number")
        .otherwise("loaded")
    )
    records = (
        explode_records(files)
        .withColumns(map_fields_to_columns(table))
        .withColumns({"status": status, **parsed_numbers})
    )
    return records.select(*RECORD_ID, "status", *dtypes, "fields")


def load_product_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the product files and return every record with its ``status`` and, if loaded, its typed values.

    A file is rejected only for an invalid header. Loaded records are written to ``table``, and the rest to
    ``quarantine`` with their raw fields and rejection reason.
    """
    files = materialize_validated_files(
        with_rejection_reason(
            load_split_files(spark, data_dir, ["products"]),
            {"bad_header": "NOT header_ok"},
        )
    )
    records = typed_records(files, "products")
    results = ResultFolder.for_job(spark, output, "products_exports").store(
        table=records.where("status = 'loaded'").drop("status", "fields"),
        quarantine=records.where("status != 'loaded'").select(
            *RECORD_ID, "fields", F.col("status").alias("reason")
        ),
        refused=get_rejected_files(files),
    )
    quarantined = results["quarantine"].select(
        *RECORD_ID, F.col("reason").alias("status")
    )
    return quarantined.unionByName(
        results["table"].withColumn("status", F.lit("loaded")), allowMissingColumns=True
    )
