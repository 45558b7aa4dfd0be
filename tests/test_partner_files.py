"""Test files exported by third-party tools. Except for the sample, all files are synthetic, including malformed ones."""

import csv
import io
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import (
    BYTE_ORDER_MARK,
    to_delimited_text,
    deliveries,
    write_marketplace,
)
from tidymart.functions.missing import NA_VALUES
from tidymart.functions.numbers import parse_whole
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.validation import DataError
from tidymart.plans.exports import partners
from tidymart.sources import deliveries as delivered

JOBS = [
    partners.read_loose_files,
    partners.clean_resaved_products,
    partners.clean_guessed_times,
]


def make_resaved_file(table_name, *rows):
    """Return the table name and CSV text with an unnamed index column followed by the table's columns in reverse."""
    columns = TABLE_SCHEMAS[table_name].columns
    records = [
        [index, *[*row, *[None] * (len(columns) - len(row))][::-1]]
        for index, row in enumerate(rows)
    ]
    return table_name, to_delimited_text([["", *columns[::-1]], *records])


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *files):
        return job(
            spark,
            write_marketplace(tmp_path / "in", partner_files=deliveries(*files)),
            f"{tmp_path}/out",
        )

    return run_job


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/out/{name}")


def test_sample_parsing_matches_csv_module(spark, sample_dir):
    expected = []
    for file in pq.read_table(f"{sample_dir}/partner_files.parquet").to_pylist():
        text = file["content"].removeprefix(BYTE_ORDER_MARK)
        separator = "\t" if "\t" in text.lstrip("\r\n").partition("\n")[0] else ","
        *rows, last_row = filter(
            None,
            csv.reader(io.StringIO(text + "\nend", newline=""), delimiter=separator),
        )
        if last_row == ["end"] and all(len(row) <= len(rows[0]) for row in rows):
            for record_no, row in enumerate(rows[1:], 1):
                values = [
                    None if value in NA_VALUES else value
                    for value in row + [""] * len(rows[0])
                ]
                expected += [
                    (file["file_id"], record_no, i, name, values[i])
                    for i, name in enumerate(rows[0])
                ]
    assert expected
    assert_same_rows(partners.read_loose_files(spark, sample_dir), expected)


def test_malformed_files_are_rejected_and_valid_files_load_as_tables(
    spark, run, stored, tmp_path
):
    irregular_file = "products", ',"a\nb",A,a\n1,5" tv,"x\n""y""","big" box\n\nNA\n'
    fields_df = run(
        partners.read_loose_files,
        irregular_file,
        ("products", "\n"),
        ("products", 'a\n"x'),
        ("products", "a\n1,2"),
    )
    assert fields_df.count() == 8
    assert_same_rows(
        stored("refused").select("file_id", "reason"),
        [(2, "no_header"), (3, "cut_off"), (4, "overlong")],
    )
    df = partners.loose_table(spark, f"{tmp_path}/in", 1)
    assert df.columns == ["record_no", "column_0", "a\nb", "A", "a_3"]
    assert collect_rows(df) == [
        (1, "1", '5" tv', 'x\n"y"', "big box"),
        (2, None, None, None, None),
    ]
    with pytest.raises(DataError, match="File 3 cannot be read: cut_off"):
        partners.loose_table(spark, f"{tmp_path}/in", 3)


def test_parse_whole_accepts_only_exact_integer_values(frame):
    cases = {
        **dict.fromkeys(
            ["42", "+42", "042.0", "42.", "4.2e1", "4200E-2", ".00042e+5"], 42
        ),
        **dict.fromkeys(["0", "-0.0", "0e99999999999"], 0),
        "9007199254740993.0": 9007199254740993,
        "-9.223372036854775808e18": -(2**63),
        **dict.fromkeys(
            [
                "350.5",
                "1,250",
                "1.2 kg",
                " 1",
                "9.223372036854775808e18",
                "1e-400",
                "1e99999999999",
                ".",
            ]
        ),
        "1.0000000000000000000001": None,
    }
    df = frame("text string", [(text,) for text in cases])
    assert (
        dict(collect_rows(df.withColumn("number", parse_whole(F.col("text"))))) == cases
    )


def test_products_are_deduplicated_by_value_and_invalid_numbers_quarantined(
    run, stored
):
    sizes = [1, 2, 3, 4, 5, 6]
    first_file = make_resaved_file(
        "products", ["p", "toys", "42.0", *sizes], ["q", "toys", "350.5"], ["r", "toys"]
    )
    second_file = make_resaved_file(
        "products", ["p", "toys", "4.2e1", *sizes], ["p", "toys ", "-0", *sizes]
    )
    cleaned_df = run(
        partners.clean_resaved_products,
        first_file,
        second_file,
        ("products", "product_id\np\n"),
    )
    assert_same_rows(
        cleaned_df, [(1, 1, "p", "toys", 42, *sizes), (2, 2, "p", "toys ", 0, *sizes)]
    )
    assert collect_rows(stored("quarantine")) == [
        (1, 2, ["1", *[""] * 6, "350.5", "toys", "q"])
    ]
    assert collect_rows(stored("refused").select("file_id", "reason")) == [
        (3, "missing_columns")
    ]
    assert collect_rows(
        stored("steps").orderBy("step_no").select("rows_in", "rows_out")
    ) == [(5, 5), (5, 4), (4, 3), (3, 2)]


def test_day_month_order_is_inferred_per_file_and_column(run, stored):
    ambiguous_row = ["a", "c", "created", "2/1/18 9:05", "2.1.2018"]
    day_first = make_resaved_file(
        "shop_orders",
        ambiguous_row,
        ["b", "c", "created", "13/1/2018"],
        ["c", "c", "created", "1-13-2018"],
    )
    month_first = make_resaved_file(
        "shop_orders",
        ambiguous_row,
        ["d", "c", "created", "2/1/2018 12:30 AM", "20171015T0:30:00Z"],
    )
    review_rows = (
        ["r", "a", "2.9"],
        ["NA", "a", "5", "x", "y", "Jan 5 2018"],
        ["r", "b", 1],
        [None, "c", 3],
    )
    review_files = make_resaved_file("order_reviews", *review_rows), make_resaved_file(
        "order_reviews", ["s", "a", "1e30"]
    )
    cleaned_df = run(
        partners.clean_guessed_times, day_first, month_first, *review_files
    )
    assert_same_rows(
        cleaned_df.where("table_name = 'shop_orders'").select(
            "file_id", "record_no", *TABLE_SCHEMAS["shop_orders"].times[:2]
        ),
        [
            (1, 1, datetime(2018, 1, 2, 9, 5), datetime(2018, 2, 1)),
            (1, 2, datetime(2018, 1, 13), None),
            (2, 2, datetime(2018, 2, 1, 0, 30), datetime(2017, 10, 15, 0, 30)),
        ],
    )
    reviews_by_score_desc = [
        (3, 2, None, "a", 5, datetime(2018, 1, 5), None),
        (3, 1, "r", "a", 2, None, None),
    ]
    assert collect_rows(stored("order_reviews")) == reviews_by_score_desc
    assert "2018-01-02 09:05:00" in {
        row.order_purchase_timestamp_clean for row in stored("shop_orders").collect()
    }
    assert collect_rows(stored("refused").select("file_id", "reason")) == [
        (4, "bad_score")
    ]
    purchase_stats_df = stored("times").where(
        "column_name = 'order_purchase_timestamp'"
    )
    report_df = purchase_stats_df.select(
        "file_id", "is_day_first", "is_undecided", "n_present", "n_lost"
    )
    assert_same_rows(report_df, [(1, True, False, 3, 1), (2, False, True, 2, 0)])


@pytest.mark.parametrize("job", JOBS)
def test_folder_input_with_mixed_file_sizes_matches_table_input(
    spark, sample_dir, tmp_path, monkeypatch, job
):
    sample = (
        pq.read_table(f"{sample_dir}/partner_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    )
    files = deliveries(
        *[(file["table_name"], file["content"]) for file in sample],
        ("products", 'a\n"' + "x\n" * 3000),
    )
    (tmp_path / "partner_files").mkdir()
    for _, _, name, _, content in files:
        (tmp_path / "partner_files" / name).write_bytes(content.encode())
    monkeypatch.setattr(delivered, "WHOLE_FILE_BYTES", 3000)
    monkeypatch.setattr(delivered, "RECORDS_PER_PART", 10)
    expected = collect_rows(
        job(spark, write_marketplace(tmp_path / "table", partner_files=files))
    )
    assert expected
    assert_same_rows(job(spark, str(tmp_path), f"{tmp_path}/out"), expected)
    if job is not partners.clean_guessed_times:
        rejected_df = spark.read.parquet(f"{tmp_path}/out/refused")
        assert (len(files), "cut_off") in collect_rows(
            rejected_df.select("file_id", "reason")
        )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
