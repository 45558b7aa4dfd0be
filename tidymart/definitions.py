"""Reference queries in DuckDB SQL, used to verify job output.

A job's query is the ``.sql`` file named after it, next to its module. The query expects each table as a view of the
same name, and may use the views in ``shared_views.sql`` and the following views over the record tables:

- ``<table>_n``: the table with missing values normalized to null
- ``<table>_t``: ``<table>_n`` with timestamps parsed
- ``<table>_d``: ``<table>_n`` deduplicated, keeping the lowest ``row_no``
- ``cells``: all record tables unpivoted to one row per data cell
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from tidymart.functions.missing import NA_VALUES
from tidymart.layouts import DECIMAL, INTEGER, TABLE_SCHEMAS, Layout

_NA_VALUES_SQL = ", ".join(f"'{na_value}'" for na_value in NA_VALUES)
_TIMESTAMP_REGEX = r"\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?)?"


def _null_if_missing_sql(name: str, logical_type: str) -> str:
    if logical_type == INTEGER:
        return name
    # Avoid isnan: DuckDB evaluates it from Parquet statistics where possible, and those exclude NaN.
    is_present = (
        f"{name}::VARCHAR NOT LIKE '%nan'"
        if logical_type == DECIMAL
        else f"{name} NOT IN ({_NA_VALUES_SQL})"
    )
    return f"CASE WHEN {is_present} THEN {name} END AS {name}"


def _parse_timestamp_sql(name: str) -> str:
    matches_format = (
        f"regexp_full_match({name}, '{_TIMESTAMP_REGEX}') AND {name} NOT LIKE '0000%'"
    )
    formats = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']"
    return (
        f"CASE WHEN {matches_format} THEN try_strptime({name}, {formats}) END AS {name}"
    )


def _table_views(table: str, schema: Layout) -> list[str]:
    normalized_columns = ", ".join(
        _null_if_missing_sql(name, logical_type)
        for name, logical_type in schema.kinds.items()
    )
    parsed_columns = ", ".join(
        _parse_timestamp_sql(name) if name in schema.times else name
        for name in schema.columns
    )
    return [
        f"{table}_n AS (SELECT row_no, {normalized_columns} FROM {table})",
        f"{table}_t AS (SELECT row_no, {parsed_columns} FROM {table}_n)",
        f"{table}_d AS (SELECT min(row_no) AS row_no, {', '.join(schema.columns)} FROM {table}_n GROUP BY ALL)",
    ]


def _cell_views() -> list[str]:
    metadata_rows, cell_queries = [], []
    for table, schema in TABLE_SCHEMAS.items():
        for position, (name, dtype) in enumerate(schema.types.items()):
            numeric_expr = "NULL" if dtype == "string" else name
            column_key = f"'{table}', '{name}', {position}"
            metadata_rows.append(f"({column_key}, '{dtype}')")
            cell_queries.append(
                f"SELECT {column_key}, row_no, {name}::VARCHAR, {numeric_expr}::DOUBLE FROM {table}_n"
            )
    return [
        f"missing_words(word) AS (SELECT unnest([{_NA_VALUES_SQL}]))",
        f"data_columns(table_name, column_name, position, data_type) AS (VALUES {', '.join(metadata_rows)})",
        f"cells(table_name, column_name, position, row_no, text, number) AS ({' UNION ALL '.join(cell_queries)})",
    ]


def with_shared_views(query: str) -> str:
    """Return the query with all shared views prepended as CTEs."""
    views = [
        view
        for table, schema in TABLE_SCHEMAS.items()
        for view in _table_views(table, schema)
    ]
    views += [
        *_cell_views(),
        Path(__file__).with_name("shared_views.sql").read_text(encoding="utf-8"),
    ]
    return "WITH " + ",\n".join(views) + f"\nSELECT * FROM (\n{query})"


def definition_path(job: Callable) -> Path:
    """Return the path of a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_sql_definition(job: Callable) -> str:
    """Return the reference query, including shared views, for a job run with its default arguments."""
    return with_shared_views(definition_path(job).read_text(encoding="utf-8"))
