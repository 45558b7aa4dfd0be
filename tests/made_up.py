"""Small marketplace datasets for tests. All IDs, locations, comments and malformed files are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidymart.layouts import TABLE_SCHEMAS

NAN = float("nan")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "time": pa.timestamp("us"),
}
_DELIVERY_SCHEMA = {
    "file_id": "bigint",
    "table_name": "string",
    "file_name": "string",
    "received_at": "time",
    "content": "string",
}
_SCHEMAS = {
    **{
        name: {"row_no": "bigint", **schema.types}
        for name, schema in TABLE_SCHEMAS.items()
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "export_files": _DELIVERY_SCHEMA,
    "partner_files": _DELIVERY_SCHEMA,
}

_MISSING_VALUES = {
    "string": [None, "", "NA", "null", "#N/A N/A", "-1.#QNAN"],
    "bigint": [None],
    "double": [None, NAN],
}
_CITIES = [
    "são tomé",
    "sa\N{COMBINING TILDE}o tomé",
    "SÃO TOMÉ",
    "são tomé ",
    " ",
    "na",
    "Null",
    "Ａ",
    "📦",
    "x" * 300,
]
_COMMENTS = [
    'say "hi", ok',
    "two\nlines",
    "a\r\n\r\nb",
    " tab\there ",
    "back\\",
    '\\"',
    '"',
    "📦",
    "#1",
    'x"y,' * 9000,
]
_EDGE_CASE_TIMESTAMPS = [
    "2017-10-15 00:30:00",
    "2018-2-17 23:30",
    "2016-02-29",
    "1500-3-1 1:2:3",
    "9999-12-31 23:59:59",
    "2018-02-30 10:00:00",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00:60",
    "0000-00-00 00:00:00",
    " 2018-01-01",
    "2018-01-01 ",
    "2018-01-01\n",
    "2018-01-01T10:00:00",
    "2018-01-01 10:00:00.5",
    "2018-01-01 10",
    "02/01/2018 10:00",
    "2018",
    "pending",
]


def write_marketplace(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the given rows as Parquet tables. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, types in _SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        records = [dict(zip(types, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def add_row_numbers(rows: Sequence[Sequence]) -> list[tuple]:
    """Prepend a 1-based ``row_no`` to each row."""
    return [(row_no, *row) for row_no, row in enumerate(rows, 1)]


def deliveries(*files: tuple[str, str]) -> list[tuple]:
    """Build ``export_files`` rows from (table name, content) pairs, with file IDs starting at 1."""
    return [
        (n, table, f"{n:04d}_{table}.csv", datetime(2018, 1, 1), text)
        for n, (table, text) in enumerate(files, 1)
    ]


def to_delimited_text(
    rows: Sequence[Sequence], separator: str = ",", line_end: str = "\n"
) -> str:
    """Serialize rows as delimited text, writing nulls as empty fields."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(f'"\r\n{separator}')
            else text
        )

    return "".join(separator.join(map(format_field, row)) + line_end for row in rows)


def _random_timestamp(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    ts = datetime(2018, rng.choice([1, 2, 3, 6, 7, 8]), 1) + timedelta(
        seconds=rng.randrange(20 * 86400)
    )
    unpadded = f"{ts.year}-{ts.month}-{ts.day} {ts.hour}:{ts.minute}"
    return rng.choice([str(ts), f"{ts:%Y-%m-%d}", unpadded])


def _random_value(rng: random.Random, table: str, column: str) -> object:
    dtype = TABLE_SCHEMAS[table].types[column]
    if column == "review_score":
        return rng.choice([1.0, 2.9, 3.0, 4.0, 5.0, 5.0, 5.9, -1.5, -0.5, 0.0, 6.0])
    if rng.random() < 0.04:
        return rng.choice(_MISSING_VALUES[dtype])
    if column in TABLE_SCHEMAS[table].times:
        return _random_timestamp(rng)
    is_hot = rng.random() < 1 / 3
    if dtype == "bigint":
        return 4 if is_hot else rng.randrange(12 if "zip" in column else 40)
    if dtype == "double":
        return (
            12.5
            if is_hot
            else rng.choice([0.0, -0.0, 85.0, *[round(rng.uniform(-5, 40), 2)] * 10])
        )
    if column.endswith("_id"):
        return f"{column[0]}{0 if is_hot else rng.randrange(60)}"
    values_by_suffix = {
        "city": _CITIES,
        "state": ["AA", "AB", "aa"],
        "title": _COMMENTS[:-1],
        "message": _COMMENTS,
    }
    return rng.choice(
        values_by_suffix.get(
            column.rsplit("_", 1)[-1], ["toys", "TOYS", "toys ", "tools", "unknown"]
        )
    )


def _random_records(rng: random.Random, table: str, n_rows: int) -> list[list]:
    rows: list[list] = []
    for _ in range(n_rows):
        if rows and rng.random() < 0.25:
            source_fields = zip(
                rng.choice(rows[:3] + rows[-3:]),
                TABLE_SCHEMAS[table].types.values(),
                strict=True,
            )
            rows.append(
                [
                    (
                        rng.choice(_MISSING_VALUES[dtype])
                        if value in _MISSING_VALUES[dtype]
                        else value
                    )
                    for value, dtype in source_fields
                ]
            )
        else:
            rows.append(
                [
                    _random_value(rng, table, column)
                    for column in TABLE_SCHEMAS[table].columns
                ]
            )
    return rows


def _generate_export_files(rng: random.Random, table: str) -> list[str]:
    header = TABLE_SCHEMAS[table].columns
    rows = _random_records(rng, table, 12)
    numeric_edge_cases = [
        [*rows[0][:2], text, *rows[0][3:]]
        for text in ("4,5", "12 kg", "+07", " 3", "NA", "4.", ".5e1")
    ]
    return [
        to_delimited_text([header, *rows]),
        to_delimited_text([header, *rows]),
        BYTE_ORDER_MARK
        + "\r\n"
        + to_delimited_text([header, *rows[:6], [], rows[7][:3]], "\t", "\r\n")[:-2],
        ",".join(f'"{column}"' for column in header)
        + "\n"
        + to_delimited_text([[None] * len(header), [" "]])
        + '""',
        to_delimited_text([header, *numeric_edge_cases], "\t"),
        to_delimited_text([header, rows[0], [*rows[1], None]]),
        to_delimited_text([header[::-1], rows[0][::-1]]),
        to_delimited_text(
            [[*header, "is_new"], [*rows[0], "TRUE"], [*rows[1], "false"]]
        ),
        to_delimited_text([header, range(len(header))], ";"),
        to_delimited_text([header]),
        "\n\r\n",
        "",
    ]


def generate_edge_case_marketplace(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate randomly ordered, skewed rows for all tables: one hot value fills a third of each key column."""
    rng = random.Random(seed)
    tables = {}
    for name in TABLE_SCHEMAS:
        rows = [
            (2**40 + 3 * i, *row)
            for i, row in enumerate(_random_records(rng, name, 200))
        ]
        tables[name] = rng.sample(rows, len(rows))
    files = [
        (name, content)
        for name in TABLE_SCHEMAS
        for content in _generate_export_files(rng, name)
    ]
    return {
        **tables,
        "category_translation": [("toys", "playthings"), ("unused", "tools")],
        "export_files": deliveries(*files, ("invoices", "a,b\n1,2\n")),
    }
