"""Audit and cleaning jobs for the record tables. Each job takes a raw table and writes named results.

By default, a table must contain every column in its schema. Extra columns are audited and passed through.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidymart.functions.names import ROW_NO, column
from tidymart.functions.numbers import parse_decimal, strict_int, whole_number
from tidymart.functions.times import STANDARD_FORMATS, parse_timestamp
from tidymart.layouts import (
    TABLE_SCHEMAS,
    ORDER_TIMES,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_TIMESTAMP_COLUMNS,
)
from tidymart.operators.columns import data_columns, replace_columns, require_columns
from tidymart.operators.distributions import STATISTICS
from tidymart.operators.duplicates import (
    COPIES,
    count_duplicates_by_hash,
    deduplicate_with_counts,
)
from tidymart.operators.frames import prepend_literals, union_all
from tidymart.operators.missing import drop_incomplete, normalize_missing
from tidymart.operators.ordering import head, sort_rows, top_k
from tidymart.operators.profile import (
    column_report,
    table_counts_from_groups,
    describe_table,
    missing_by_column,
    table_counts,
    table_info,
)
from tidymart.operators.time_formats import infer_time_parsers
from tidymart.operators.validation import DataError, require_whole_numbers
from tidymart.plans.preparation.rules import (
    cleaned_reviews,
    parse_times,
    parse_orders,
    filter_purchased_orders,
)
from tidymart.plans.preparation.steps import catalogue_steps
from tidymart.sources.parquet import materialize
from tidymart.sources.tables import ResultFolder


@dataclass(frozen=True)
class Options:
    """Validation and cleaning options.

    Timestamps are parsed using ``time_formats``, or formats inferred per column if ``guess_times`` is set.
    A score that cannot be converted to an integer fails the job; if ``strict_scores`` is false, it becomes null
    and is reported in ``unusable_scores`` instead.
    If ``whole_layout`` is false, a table needs only its job's ``required`` columns rather than the full schema.
    """

    time_formats: Sequence[str] = STANDARD_FORMATS
    guess_times: bool = False
    strict_scores: bool = True
    whole_layout: bool = True

    def time_parsers(self, df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
        """Return a timestamp parsing expression for each of the given string columns."""
        if self.guess_times:
            return infer_time_parsers(df, cols)
        return {name: parse_timestamp(column(name), self.time_formats) for name in cols}


class TableJob(Protocol):
    required: tuple[str, ...]

    def run(self, raw_df: DataFrame, results: ResultFolder) -> None: ...


def _unpivot_metrics(report_df: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    values = [F.col(name).cast("double") for name in metric_cols]
    return report_df.select("column_name", *values).unpivot(
        "column_name", list(metric_cols), "metric", "value"
    )


@dataclass(frozen=True)
class Audit:
    """Profile a table without modifying it, writing ``preview``, ``counts``, ``columns`` and combined ``metrics``.

    Exact ``statistics`` are also computed for the ``described`` columns. With ``as_histogram``, the metrics include
    first-occurrence and duplicate counts (omitting zeros) instead of missing value and duplicate totals.
    """

    required: tuple[str, ...]
    described: tuple[str, ...] = ()
    as_histogram: bool = False

    def run(self, raw_df: DataFrame, results: ResultFolder) -> None:
        df = normalize_missing(raw_df)
        statistics = (
            {"statistics": lambda: self._statistics(df)} if self.described else {}
        )
        results.store(preview=head(raw_df), counts=table_counts(df), **statistics)
        columns_df = column_report(df, results["counts"])
        metrics = [
            self._table_metrics(results["counts"]),
            _unpivot_metrics(columns_df, ["n_present"]),
        ]
        if self.described:
            metrics.append(_unpivot_metrics(results["statistics"], STATISTICS))
        results.store(columns=columns_df, metrics=union_all(metrics))

    def _statistics(self, df: DataFrame) -> DataFrame:
        selected_df = df.select(*self.described)
        return describe_table(
            replace_columns(
                selected_df, data_columns(selected_df, StringType), parse_decimal
            )
        )

    def _table_metrics(self, counts_df: DataFrame) -> DataFrame:
        totals_df = prepend_literals(counts_df, column_name="*")
        if not self.as_histogram:
            return _unpivot_metrics(
                totals_df, ["n_rows", "n_columns", "n_missing", "n_duplicates"]
            )
        metrics = _unpivot_metrics(
            totals_df, ["n_rows", "n_columns", "n_first", "n_duplicates"]
        )
        return metrics.where("value > 0 OR metric IN ('n_rows', 'n_columns')")


@dataclass(frozen=True)
class CleanCatalogue:
    """Store the distinct complete rows as ``table``, with a ``preview``, ``counts`` and the shape by ``steps``."""

    required: tuple[str, ...]

    def run(self, raw_df: DataFrame, results: ResultFolder) -> None:
        grouped_df = materialize(deduplicate_with_counts(normalize_missing(raw_df)))
        results.store(
            table=drop_incomplete(grouped_df.drop(COPIES)),
            preview=head(raw_df),
            counts=table_counts_from_groups(grouped_df),
            steps=catalogue_steps(grouped_df),
        )


@dataclass(frozen=True)
class CleanOrders:
    """Write the deduplicated orders as ``parsed``, and those with a purchase timestamp as ``table``.

    ``preview``, ``counts`` and ``columns`` profile the input. ``repeats`` and ``missing`` profile the deduplicated
    rows before parsing, and ``parse_losses`` counts the timestamps that match none of the formats.
    """

    options: Options
    required: tuple[str, ...] = ("order_id", *ORDER_TIMES)

    def run(self, raw_df: DataFrame, results: ResultFolder) -> None:
        grouped_df = materialize(deduplicate_with_counts(normalize_missing(raw_df)))
        distinct_df = grouped_df.drop(COPIES)
        results.store(
            parsed=parse_orders(
                distinct_df, self.options.time_parsers(raw_df, ORDER_TIMES)
            ),
            preview=head(raw_df),
            counts=table_counts_from_groups(grouped_df),
            repeats=lambda: count_duplicates_by_hash(distinct_df),
            missing=missing_by_column(distinct_df),
        )
        if results["repeats"].first().n_duplicates:
            raise DataError("Repeated orders remain after their removal")
        results.store(
            table=filter_purchased_orders(results["parsed"]),
            columns=column_report(raw_df, results["counts"]),
            parse_losses=_count_parse_failures(
                results["missing"], results["parsed"].select(*ORDER_TIMES)
            ),
        )


@dataclass(frozen=True)
class CleanReviews:
    """Validate all scores, then write the first row per review ID as ``table``, sorted by descending score.

    ``top`` holds the five highest-scoring reviews. ``preview``, ``columns`` and the optional ``counts`` profile
    the input, and ``missing`` counts missing values across all rows after parsing.
    """

    options: Options
    with_counts: bool = False
    required: tuple[str, ...] = (
        "review_id",
        "review_score",
        *REVIEW_COMMENT_COLUMNS,
        *REVIEW_TIMESTAMP_COLUMNS,
    )

    def run(self, raw_df: DataFrame, results: ResultFolder) -> None:
        reviews = normalize_missing(raw_df)
        parsers = self.options.time_parsers(raw_df, REVIEW_TIMESTAMP_COLUMNS)
        reports = (
            {"counts": table_counts(reviews)}
            if self.with_counts
            else {"columns": table_info(reviews)}
        )
        if self.options.strict_scores:
            require_whole_numbers(reviews, "review_score")
        else:
            invalid_df = reviews.where(whole_number(F.col("review_score")).isNull())
            reports["unusable_scores"] = invalid_df.select(
                ROW_NO, "review_id", "review_score"
            )
        cleaned_df = cleaned_reviews(
            reviews, parsers, strict_int if self.options.strict_scores else whole_number
        )
        results.store(
            table=sort_rows(cleaned_df, "review_score", ascending=False),
            preview=head(raw_df),
            **reports,
        )

        deferred = (
            {"columns": column_report(raw_df, results["counts"])}
            if self.with_counts
            else {}
        )
        missing_df = deferred["columns"] if self.with_counts else results["columns"]
        parsed_df = parse_times(
            reviews.select(*REVIEW_TIMESTAMP_COLUMNS), REVIEW_TIMESTAMP_COLUMNS, parsers
        )
        results.store(
            top=top_k(results["table"], "review_score"),
            missing=_count_parse_failures(missing_df, parsed_df),
            **deferred,
        )


def _count_parse_failures(missing_before: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return each column's ``n_missing`` after parsing and how many of those are parse failures (``n_unparsed``).

    Only the timestamp columns are scanned.
    """
    missing_after = missing_by_column(parsed_df).withColumnRenamed(
        "n_missing", "n_after"
    )
    return missing_before.join(missing_after, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n_after, n_missing) AS n_missing",
        "coalesce(n_after - n_missing, 0) AS n_unparsed",
    )


def table_jobs(
    options: Options = Options(), with_counts: bool = False
) -> dict[str, TableJob]:
    """Map each record table to its job. With ``with_counts``, every job writes ``counts``."""
    return {
        "geolocation": Audit(
            ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
        ),
        "shop_customers": Audit(
            ("customer_id", "customer_zip_code_prefix"),
            described=("customer_zip_code_prefix",),
        ),
        "shop_orders": CleanOrders(options),
        "order_items": Audit(
            ("order_id", "freight_value"),
            described=("freight_value",),
            as_histogram=True,
        ),
        "order_payments": Audit(("order_id", "payment_value"), as_histogram=True),
        "order_reviews": CleanReviews(options, with_counts),
        "products": CleanCatalogue(("product_id",)),
        "sellers": CleanCatalogue(("seller_id",)),
    }


def require_known_tables(names: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any names that are not known record tables."""
    unknown = [name for name in names if name not in TABLE_SCHEMAS]
    if unknown:
        raise ValueError(
            f"Unknown tables {unknown}; the tables are {list(TABLE_SCHEMAS)}"
        )


def require_job_columns(
    name: str, raw_df: DataFrame, options: Options = Options()
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from the raw table."""
    require_known_tables([name])
    required_cols = (
        TABLE_SCHEMAS[name].columns
        if options.whole_layout
        else table_jobs()[name].required
    )
    require_columns(raw_df, [ROW_NO, *required_cols], f"Table {name}")


def run_table_job(
    name: str,
    raw_df: DataFrame,
    results: ResultFolder,
    options: Options = Options(),
    with_counts: bool = False,
) -> ResultFolder:
    """Validate the required columns and run the named table's job on its raw data."""
    require_job_columns(name, raw_df, options)
    table_jobs(options, with_counts)[name].run(raw_df, results)
    return results
