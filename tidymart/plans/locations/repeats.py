"""Flag and remove the duplicate rows counted by the geolocation audit."""

from pyspark.sql import DataFrame, SparkSession

from tidymart.functions.names import ROW_NO
from tidymart.operators import duplicates
from tidymart.sources.tables import load, store_result


def flag_duplicates(
    spark: SparkSession, data_dir: str, table: str = "geolocation"
) -> DataFrame:
    """Return each row's ``is_duplicate`` flag and the row number of its first occurrence, ``first_row_no``."""
    return duplicates.flag_duplicates(load(spark, data_dir, table)).select(
        ROW_NO, "is_duplicate", "first_row_no"
    )


def distinct_geolocation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the first occurrence of each geolocation row, with its occurrence count as ``n_copies``."""
    deduplicated = duplicates.deduplicate_with_counts(
        load(spark, data_dir, "geolocation")
    )
    return store_result(
        deduplicated.withColumnRenamed(duplicates.COPIES, "n_copies"),
        output,
        "distinct_geolocation",
    )
