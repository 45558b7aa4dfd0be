"""Distribution drift detection between delivered files and their target tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tidymart.functions.numbers import parse_decimal
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.columns import replace_columns
from tidymart.operators.distributions import compare_distributions
from tidymart.operators.profile import COLUMN_ID, reindex_by_column, unpivot_tables
from tidymart.plans.profiling.columns import select_columns_by_type
from tidymart.sources.deliveries import (
    get_accepted_records,
    validate_files,
    load_split_files,
    materialize_validated_files,
)
from tidymart.sources.tables import load_columns


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column's count, mean and distribution between its table and the accepted files.

    ``max_gap`` is the Kolmogorov-Smirnov statistic, the largest difference between the two empirical CDFs. It is near 0
    if the distributions match, and near 1 if the files use a different unit. Non-numeric values are ignored.
    """
    tables = load_columns(
        spark,
        data_dir,
        {name: schema.columns for name, schema in TABLE_SCHEMAS.items()},
    )
    baseline = select_columns_by_type(tables, NumericType)
    files = materialize_validated_files(
        validate_files(load_split_files(spark, data_dir)), partition_by="table_name"
    )
    incoming = {
        name: replace_columns(
            get_accepted_records(files, name).select(df.columns),
            df.columns,
            parse_decimal,
        )
        for name, df in baseline.items()
    }
    drift = compare_distributions(
        unpivot_tables(baseline, "double"),
        unpivot_tables(incoming, "double"),
        [COLUMN_ID],
    )
    return reindex_by_column(
        baseline, drift, zeros=["n_before", "n_after"]
    ).withColumnsRenamed(
        {
            "n_before": "n_in_table",
            "n_after": "n_in_files",
            "mean_before": "table_mean",
            "mean_after": "files_mean",
        }
    )
