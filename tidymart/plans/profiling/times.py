"""Data quality checks for timestamp columns: formats, chronological order and monthly missing rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymart.functions.missing import null_if_na_string
from tidymart.functions.names import ROW_NO
from tidymart.functions.times import (
    month_index,
    format_month,
    parse_timestamp,
    seconds_between,
)
from tidymart.layouts import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    HANDED_OVER,
    TABLE_SCHEMAS,
    ORDER_TIMES,
    PURCHASED,
)
from tidymart.operators.columns import cells
from tidymart.operators.frames import union_named_tables
from tidymart.operators.joins import lookup
from tidymart.operators.time_formats import (
    infer_formats,
    parse_with_inferred_formats,
    time_format_report,
)
from tidymart.plans.preparation.rules import parse_times
from tidymart.sources.deliveries import explode_records, load_split_files
from tidymart.sources.parquet import materialize
from tidymart.sources.tables import ResultFolder, load, load_tables

TIME_COLUMNS = {
    name: schema.times for name, schema in TABLE_SCHEMAS.items() if schema.times
}

# Maps each rule to (timestamp column, column it must not precede).
TIMELINE_RULES = {
    "approval": (APPROVED, PURCHASED),
    "handover": (HANDED_OVER, APPROVED),
    "delivery": (DELIVERED, HANDED_OVER),
    "estimate": (ESTIMATED, PURCHASED),
}


def timestamp_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each standard format, and the unparseable values, per timestamp column."""
    tables = load_tables(spark, data_dir, TIME_COLUMNS)
    return union_named_tables(
        {
            name: time_format_report(df, TIME_COLUMNS[name])
            for name, df in tables.items()
        }
    )


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order row and violated ``rule``, with the size of the violation in ``seconds_early``."""
    orders = parse_times(load(spark, data_dir, "shop_orders"), ORDER_TIMES)
    diffs = [
        seconds_between(F.col(time), F.col(prior)).alias(rule)
        for rule, (time, prior) in TIMELINE_RULES.items()
    ]
    checked = orders.select(ROW_NO, *diffs).unpivot(
        ROW_NO, list(TIMELINE_RULES), "rule", "seconds_early"
    )
    return checked.where("seconds_early > 0")


def monthly_order_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post-purchase timestamp's missing or unparseable rate between consecutive purchase months."""
    orders = load(spark, data_dir, "shop_orders")
    orders = orders.withColumn(
        "purchase_month", format_month(parse_timestamp(F.col(PURCHASED)))
    )
    value = F.col("value")
    counts = (
        cells(
            orders,
            [APPROVED, HANDED_OVER, DELIVERED, ESTIMATED],
            "string",
            keep=["purchase_month"],
        )
        .where("purchase_month IS NOT NULL")
        .groupBy("purchase_month", "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_missing"),
            (F.count(value) - F.count(parse_timestamp(value))).alias("n_unparsed"),
        )
        .withColumn("bad_share", F.expr("(n_missing + n_unparsed) / n_rows"))
    )
    month_window = Window.partitionBy("column_name").orderBy(
        month_index(F.col("purchase_month"))
    )
    return counts.withColumn(
        "previous_share", F.max("bad_share").over(month_window.rangeBetween(-1, -1))
    )


def _extract_time_fields(files: DataFrame) -> DataFrame:
    """Extract timestamp fields from split files by header name, regardless of column position.

    Records with extra fields are included. If an extra field shifts a timestamp, the value in its place stays unparsed.
    """
    time_columns = [name for names in TIME_COLUMNS.values() for name in names]
    return (
        explode_records(files, "table_name", "header")
        .select("*", F.posexplode("header").alias("position", "column_name"))
        .where(F.col("column_name").isin(time_columns))
        .withColumns(
            {
                ROW_NO: F.col("record_no"),
                "value": null_if_na_string("get(fields, position)"),
            }
        )
        .select("table_name", "file_id", ROW_NO, "column_name", "value")
    )


def guess_time_formats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each timestamp column's formats from its values and parse it with them.

    Returns one row per timestamp column of each delivered file, and of the orders and reviews (null ``file_id``).
    ``time_format`` is the most common format and matches ``n_in_format`` values; ``n_parsed`` also counts matches of
    ``other_formats``. ``is_ambiguous`` flags that day and month could be swapped in one of the formats. All values
    are written with their parsed timestamps to ``parsed``, and the inferred formats to ``formats``.
    """
    tables = load_tables(spark, data_dir, ["shop_orders", "order_reviews"])
    table_values = union_named_tables(
        {
            name: cells(df, TIME_COLUMNS[name], "string", keep=[ROW_NO])
            for name, df in tables.items()
        }
    )
    file_values = _extract_time_fields(
        load_split_files(spark, data_dir, list(TIME_COLUMNS))
    )
    values = materialize(
        file_values.unionByName(table_values, allowMissingColumns=True)
    )
    group_keys = ["table_name", "file_id", "column_name"]

    results = ResultFolder.for_job(spark, output, "time_formats").store(
        formats=infer_formats(values, group_keys)
    )
    with_formats = lookup(
        values,
        results["formats"].select(*group_keys, "formats.format"),
        group_keys,
        nulls_match=True,
    )
    results.store(
        parsed=with_formats.withColumn(
            "time", parse_with_inferred_formats(F.col("value"), F.col("format"))
        ).drop("format")
    )
    return results["formats"].selectExpr(
        *group_keys,
        "get(formats, 0).format AS time_format",
        "nullif(array_join(slice(formats.format, 2, size(formats)), ' | '), '') AS other_formats",
        "array_contains(formats.is_ambiguous, true) AS is_ambiguous",
        "n_present",
        "coalesce(get(formats, 0).n_parsed, 0) AS n_in_format",
        "aggregate(formats.n_parsed, 0L, (so_far, n) -> so_far + n) AS n_parsed",
        "array_min(formats.earliest) AS earliest",
        "array_max(formats.latest) AS latest",
    )
