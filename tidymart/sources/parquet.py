"""Write results and materialize intermediate tables as Parquet."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidymart.sources.files import Scratch, require_replaceable, create_scratch_folder


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table at ``path``, and return a DataFrame that reads it."""
    require_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and return a DataFrame that reads the stored copy.

    Unlike a cache, the copy survives executor loss, truncates the lineage, and has a known size for
    planning downstream joins.
    """
    return write_table(
        df, f"{create_scratch_folder(df.sparkSession)}/table", partition_by
    )


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete the intermediate tables it created."""
    path = f"{create_scratch_folder(spark)}/table"
    with Scratch(spark):
        return write_table(step(), path)
