"""Tests for reading and writing CSV and TSV files. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import BYTE_ORDER_MARK, to_delimited_text, add_row_numbers
from tidymart.operators.validation import DataError
from tidymart.sources.delimited import (
    read_csv,
    read_delimited,
    read_tsv,
    write_delimited,
)
from tidymart.sources.tables import write_tables


@pytest.fixture
def file(tmp_path):
    def write_file(content, name="table.csv"):
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path / name)

    return write_file


@pytest.fixture(scope="module")
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.maxPartitionNum", "6")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def collect_in_file_order(df):
    return collect_rows(df.orderBy("row_no").drop("row_no"))


def random_texts(n):
    rng = random.Random(n)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        "\t",
        '"',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        "📦",
        BYTE_ORDER_MARK,
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(7))) or None for _ in range(n)
    ]


def test_read_csv_matches_pandas(spark, file):
    path = file(
        BYTE_ORDER_MARK
        + 'id,price,note\r\n01,2.5,"say ""hi"", ok"\r\n\r\n2,NA, b\\ \r\n3\r\n4,1,5" disk'
    )
    df = read_csv(spark, path)
    assert df.dtypes == [
        ("row_no", "bigint"),
        ("id", "bigint"),
        ("price", "double"),
        ("note", "string"),
    ]
    pandas_df = pd.read_csv(path).astype(object)
    assert collect_in_file_order(df) == list(
        pandas_df.where(pandas_df.notna(), None).itertuples(index=False)
    )
    assert sorted(row.row_no for row in df.collect()) == [1, 3, 4, 5]


def test_keeps_record_with_only_empty_fields(spark, file):
    assert collect_in_file_order(read_tsv(spark, file("a\tb\n\t\n \n1\t2\n"), {})) == [
        (None, None),
        (" ", None),
        ("1", "2"),
    ]


@pytest.mark.parametrize("start", ["\n\r\n", BYTE_ORDER_MARK + "\r\n", BYTE_ORDER_MARK])
def test_skips_bom_and_blank_lines_before_header(spark, file, start):
    df = read_delimited(spark, file(f'{start}"a.b"\t"c d"\n1\t2'))
    assert df.columns == ["row_no", "a.b", "c d"] and collect_in_file_order(df) == [
        (1, 2)
    ]


@pytest.mark.parametrize(("separator", "line_end"), [(",", "\r\n"), ("\t", "\n")])
def test_multiline_records_preserve_text_and_order_across_splits(
    tiny_splits, file, tmp_path, separator, line_end
):
    rows = list(
        zip(
            range(300),
            random_texts(300),
            [*random_texts(299), 'long\n"text"\n' * 400],
            strict=True,
        )
    )
    for name, file_rows in {
        "b.csv": rows[40:],
        "a.csv": rows[:40],
        "c.csv": [],
    }.items():
        file(
            to_delimited_text(
                [("id", "title", "message"), *file_rows], separator, line_end
            ),
            name,
        )
    assert (
        collect_in_file_order(
            read_delimited(tiny_splits, str(tmp_path), types={"id": "bigint"})
        )
        == rows
    )


def test_bare_quote_is_literal_alongside_quoted_newlines(spark, file):
    path = file('a,"b\nc"\n1,5" disk\n2,"x\ny"\n3,"big" box\n4,7" disk\n')
    df = read_csv(spark, path)
    assert df.columns[1:] == list(pd.read_csv(path).columns) == ["a", "b\nc"]
    assert collect_in_file_order(df) == [
        (1, '5" disk'),
        (2, "x\ny"),
        (3, "big box"),
        (4, '7" disk'),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_parsing_random_quotes_and_newlines_matches_csv_module(tiny_splits, file, seed):
    body = "".join(
        random.Random(seed).choices(
            ['"', ",", "\n", "\r\n", "ab", "é"], [3, 2, 3, 1, 4, 1], k=6000
        )
    )
    content = ",".join(f"c{i}" for i in range(20)) + f'\n{body}x"\n'
    _, *records = filter(None, csv.reader(io.StringIO(content, newline="")))
    expected = [
        tuple(field or None for field in record + [""] * (20 - len(record)))
        for record in records
    ]
    assert collect_in_file_order(read_csv(tiny_splits, file(content), {})) == expected


@pytest.mark.parametrize("content", ["a,b\n1,x\n", 'a,b\n1,"x\ny"\n'])
def test_parses_source_files_without_intermediate_copy(spark, file, content, capsys):
    read_csv(spark, file(content), {}).explain("formatted")
    schemas = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert "ReadSchema: struct<value:string>" in schemas and not any(
        "text:" in schema for schema in schemas
    )


def test_raises_if_splits_change_between_passes(spark, file):
    df = read_csv(spark, file("a\n1\n"), {})
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2")
    try:
        with pytest.raises(PySparkException, match="changed while it was being read"):
            df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", original_max_bytes)


def test_integers_written_as_floats_by_pandas_parse_as_bigint(spark, file):
    path = file(
        pd.DataFrame({"id": ["a", "b"], "weight": [42, None]}).to_csv(index=False)
    )
    assert collect_in_file_order(read_csv(spark, path, {"weight": "bigint"})) == [
        ("a", 42),
        ("b", None),
    ]
    with pytest.raises(PySparkException, match="no bigint: 42.5"):
        read_csv(spark, file("weight\n42.5\n"), {"weight": "bigint"}).collect()


@pytest.mark.parametrize(
    ("kind", "values"), [("string", ["x", None, "y"]), ("bigint", [1, None, 2])]
)
def test_single_column_round_trip_preserves_null_rows(
    spark, frame, tmp_path, kind, values
):
    rows = [(value,) for value in values]
    assert_same_rows(write_delimited(frame(f"a {kind}", rows), str(tmp_path)), rows)
    assert_same_rows(read_csv(spark, str(tmp_path)).drop("row_no"), rows)


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "table.csv.gz").write_bytes(gzip.compress(b'a,b\n1,"x\ny"\n2,z\n'))
    assert collect_in_file_order(read_csv(spark, f"{tmp_path}/table.csv.gz")) == [
        (1, "x\ny"),
        (2, "z"),
    ]


@pytest.mark.parametrize("record", ["4,5,6", "4,5,"])
def test_record_with_extra_fields_raises_even_on_count(spark, file, record):
    with pytest.raises(PySparkException, match="line 3 has more than 2 fields"):
        read_csv(spark, file(f"a,b\n1,2\n{record}\n"), {}).count()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("", "holds no header"),
        ("a,A\n1,2\n", "names a column twice"),
        ('a,b\n1,"never closed\n2,3\n', "quote that is never closed"),
        ('a,b\n5" disk,"x\ny\n', "quote that is never closed"),
        ("row_no,a\n1,x\n2,y\n1,z\n", "row_no that is missing or repeated: 1"),
        ("row_no,a\n1,x\n,y\n", "row_no that is missing or repeated: None"),
    ],
)
def test_rejects_malformed_file(spark, file, content, complaint):
    with pytest.raises(DataError, match=complaint):
        read_csv(spark, file(content))


def test_rejects_mismatched_headers(spark, file, tmp_path):
    file("a,b\n1,2\n", "first.csv")
    file("b,a\n1,2\n", "second.csv")
    with pytest.raises(DataError, match="differ in their headers"):
        read_csv(spark, str(tmp_path))


def test_warns_on_wrong_separator(spark, file, caplog):
    assert read_csv(spark, file("a\tb\n1\t2\n")).columns == ["row_no", "a\tb"]
    assert "is the separator right" in caplog.text


@pytest.mark.parametrize("separator", [",", "\t"])
def test_round_trip_preserves_text(spark, frame, tmp_path, separator):
    rows = add_row_numbers(
        list(
            zip(random_texts(400), [*random_texts(399), " x\r\n" * 20_000], strict=True)
        )
    )
    df = frame("row_no bigint, title string, message string", rows).repartition(3)
    write_delimited(df.limit(7), str(tmp_path), separator)
    assert_same_rows(write_delimited(df, str(tmp_path), separator), rows)
    assert_same_rows(read_delimited(spark, str(tmp_path), types={}), rows)


def test_rejects_unknown_output_format(frame, tmp_path):
    with pytest.raises(ValueError, match="Unknown format 'xml'"):
        write_tables({"table": frame("a int")}, str(tmp_path), "xml")
