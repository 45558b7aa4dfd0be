"""Tests for what the export ingestion jobs load and reject. All files, including malformed ones, are synthetic."""

from datetime import datetime

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import (
    generate_edge_case_marketplace,
    to_delimited_text,
    deliveries,
    write_marketplace,
)
from tidymart.definitions import load_sql_definition
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.time_formats import infer_and_parse_times
from tidymart.operators.validation import DataError
from tidymart.plans.exports import checks, reading
from tidymart.plans.exports.run import prepare_exports
from tidymart.plans.preparation.run import read_prepared
from tidymart.plans.profiling.times import guess_time_formats, timestamp_parse_report
from tidymart.sources import deliveries as delivered
from tidymart.sources.deliveries import load_deliveries
from tidymart.sources.delivery_folders import DeliveryFolder


def export(table, *rows):
    return table, to_delimited_text([TABLE_SCHEMAS[table].columns, *rows])


@pytest.fixture(scope="module")
def both_forms(tmp_path_factory):
    """Write the same deliveries as a Parquet table and as raw files, and return both data directories."""
    files = [
        row
        for row in generate_edge_case_marketplace()["export_files"]
        if row[1] in TABLE_SCHEMAS
    ]
    export_dir = tmp_path_factory.mktemp("loose files") / "export_files"
    export_dir.mkdir()
    for _, _, name, _, content in files:
        (export_dir / name).write_bytes(content.encode())
    return write_marketplace(tmp_path_factory.mktemp("table"), export_files=files), str(
        export_dir.parent
    )


@pytest.mark.parametrize(
    "job",
    [
        checks.check_export_files,
        checks.infer_export_types,
        reading.read_order_exports,
        reading.read_review_exports,
        reading.load_product_exports,
        prepare_exports,
    ],
)
def test_raw_file_input_matches_table_input(spark, both_forms, job):
    table_dir, raw_dir = both_forms
    assert_matches_sql(job(spark, raw_dir), load_sql_definition(job), table_dir)


@pytest.mark.parametrize(
    "job",
    [
        checks.check_export_files,
        reading.read_review_exports,
        checks.validate_review_scores,
    ],
)
def test_chunked_read_of_large_files_matches_table_input(
    spark, both_forms, monkeypatch, job
):
    monkeypatch.setattr(delivered, "WHOLE_FILE_BYTES", 200)
    monkeypatch.setattr(delivered, "RECORDS_PER_PART", 5)
    table_dir, raw_dir = both_forms
    assert_matches_sql(job(spark, raw_dir), load_sql_definition(job), table_dir)


def test_resolves_table_by_directory_then_file_name_then_header(spark, tmp_path):
    (tmp_path / "sellers").mkdir()
    for name in (
        "new_products.csv",
        "sellers/a b+c.csv",
        "sellers/new_products.csv",
        "z.csv",
    ):
        (tmp_path / name).write_text("x")
    (tmp_path / "y.csv").write_text(
        "\t".join(TABLE_SCHEMAS["order_items"].columns) + "\r\n"
    )
    assert_same_rows(
        DeliveryFolder(spark, str(tmp_path))
        .deliveries()
        .select("file_id", "table_name", "file_name"),
        [
            (1, "products", "new_products.csv"),
            (2, "sellers", "a b+c.csv"),
            (3, "sellers", "new_products.csv"),
            (4, "order_items", "y.csv"),
            (5, "unknown", "z.csv"),
        ],
    )


def test_every_file_in_directory_is_read_or_reported_as_rejected(spark, tmp_path):
    (tmp_path / "export_files" / "shop_orders").mkdir(parents=True)
    for name in (
        "shop_orders/a.csv",
        "shop_orders/_b.csv",
        "shop_orders/from_sellers.csv",
        "orders_2018.csv",
    ):
        (tmp_path / "export_files" / name).write_text(export("shop_orders", [name])[1])
    records = reading.read_order_exports(spark, str(tmp_path), f"{tmp_path}/out")
    expected = [
        (1, "orders_2018.csv"),
        (3, "shop_orders/a.csv"),
        (4, "shop_orders/from_sellers.csv"),
    ]
    assert_same_rows(records.select("file_id", "order_id"), expected)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/refused")) == [
        (2, "shop_orders", "_b.csv", "hidden")
    ]


def test_type_inference_reports_rejected_files(spark, tmp_path):
    files = deliveries(("sellers", "a\n1"), ("sellers", "a\n1,2"), ("sellers", ""))
    types = checks.infer_export_types(
        spark, write_marketplace(tmp_path / "in", export_files=files), f"{tmp_path}/out"
    )
    assert collect_rows(types) == [(1, 0, "a", "bigint", 1)]
    rejected = spark.read.parquet(f"{tmp_path}/out/refused")
    assert_same_rows(
        rejected.select("file_id", "reason"), [(2, "overlong"), (3, "no_header")]
    )


def test_warns_on_single_column_files(spark, awkward_dir, caplog):
    checks.check_export_files(spark, awkward_dir)
    assert "8 file(s) read as a single column" in caplog.text


def test_reports_rejected_files_with_reason(spark, tmp_path):
    files = deliveries(
        export("shop_orders", "a"),
        export("shop_orders", "b", "123456789"),
        ("shop_orders", ""),
    )
    data_dir = write_marketplace(tmp_path / "in", export_files=files)
    records = reading.read_order_exports(spark, data_dir, f"{tmp_path}/out")
    assert [row[:3] for row in records.collect()] == [(1, 1, "a")]
    rejected = spark.read.parquet(f"{tmp_path}/out/refused")
    assert_same_rows(
        rejected.select("file_id", "reason"), [(2, "overlong"), (3, "bad_header")]
    )


def test_quarantines_invalid_product_records_with_raw_fields(spark, tmp_path):
    mixed_export = export(
        "products", ["a", "toys", "+07"], ["b", "NA", "1 kg"], "0123456789"
    )
    files = deliveries(mixed_export, ("products", "x\n1"))
    reading.load_product_exports(
        spark, write_marketplace(tmp_path / "in", export_files=files), f"{tmp_path}/out"
    )
    products, quarantine, rejected = (
        spark.read.parquet(f"{tmp_path}/out/{x}")
        for x in ("table", "quarantine", "refused")
    )
    assert collect_rows(products) == [(1, 1, "a", "toys", 7, *[None] * 6)]
    assert_same_rows(
        quarantine,
        [
            (1, 2, ["b", "NA", "1 kg"], "bad_number"),
            (1, 3, list("0123456789"), "overlong"),
        ],
    )
    assert collect_rows(rejected.select("file_id", "reason")) == [(2, "bad_header")]


def test_strict_validation_reports_first_invalid_score(spark, tmp_path):
    valid = export("order_reviews", ["r", "o", "4.9"])
    invalid = export("order_reviews", ["r", "o", "5"], ["r", "o", "4,5"])
    valid_dir = write_marketplace(tmp_path / "good", export_files=deliveries(valid))
    assert collect_rows(
        checks.validate_review_scores(spark, valid_dir, strict=True)
    ) == [(1, 1, "4.9", 4, None)]
    invalid_dir = write_marketplace(
        tmp_path / "bad", export_files=deliveries(valid, invalid)
    )
    with pytest.raises(
        DataError, match="File 2, record 2: score '4,5' is not_a_number"
    ):
        checks.validate_review_scores(spark, invalid_dir, strict=True)


def test_reads_file_with_inferred_types(spark, tmp_path):
    files = deliveries(
        ("sellers", "zip\tnew\tname\n007\tTRUE\tx\nNA\tfalse\n"), ("sellers", "a\n1,2")
    )
    loaded_deliveries = load_deliveries(
        spark, write_marketplace(tmp_path, export_files=files)
    )
    assert collect_rows(checks.read_with_inferred_types(loaded_deliveries, 1)) == [
        (1, 7, True, "x"),
        (2, None, False, None),
    ]
    with pytest.raises(DataError, match="File 2"):
        checks.read_with_inferred_types(loaded_deliveries, 2)


def test_prepare_exports_keeps_rows_with_overflowing_scores_and_rerun_overwrites_output(
    spark, tmp_path
):
    overflow_export = export("order_reviews", ["r", "o", "1e30"], ["s", "o", "4.5"])
    first_batch = deliveries(
        export("products", "123456789"),
        export("order_reviews", ["r", "o", "five"]),
        overflow_export,
    )
    summary = prepare_exports(
        spark,
        write_marketplace(tmp_path / "a", export_files=first_batch),
        f"{tmp_path}/out",
    )
    assert ("order_reviews", 2, 1, 2, 8, 0, 2) in collect_rows(summary)
    scores = read_prepared(spark, f"{tmp_path}/out", "order_reviews").select(
        "review_id", "review_score"
    )
    assert_same_rows(scores, [("r", None), ("s", 4)])
    invalid_scores = read_prepared(
        spark, f"{tmp_path}/out", "order_reviews", "unusable_scores"
    )
    assert collect_rows(invalid_scores) == [((3, 1), "r", "1e30")]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/refused").select("file_id", "reason")
    ) == [(2, "bad_score")]

    second_batch = deliveries(
        export("sellers", ["s", "01", "c", "x"], ["s", "1", "c", "x"]),
        export("sellers", "s1cx"),
    )
    prepare_exports(
        spark,
        write_marketplace(tmp_path / "b", export_files=second_batch),
        f"{tmp_path}/out",
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/summary")) == [
        ("sellers", 2, 0, 3, 0, 1, 2)
    ]
    assert read_prepared(spark, f"{tmp_path}/out", "products").isEmpty()
    assert_same_rows(
        read_prepared(spark, f"{tmp_path}/out", "sellers").select("row_no.*"),
        [(1, 1), (1, 2)],
    )


def test_one_unambiguous_date_determines_day_month_order_for_column(frame):
    ambiguous_row = ("02/01/2018", "02/01/2018", "2017-10-15T00:30:00.25", "soon")
    disambiguating_row = ("25/01/2018", "01/25/2018", "5.3.2018", None)
    df = frame(
        "european string, american string, mixed string, words string",
        [ambiguous_row, disambiguating_row],
    )
    assert collect_rows(infer_and_parse_times(df, df.columns)) == [
        (
            datetime(2018, 1, 2),
            datetime(2018, 2, 1),
            datetime(2017, 10, 15, 0, 30, 0, 250000),
            None,
        ),
        (datetime(2018, 1, 25), datetime(2018, 1, 25), datetime(2018, 3, 5), None),
    ]


def test_infers_two_digit_years_time_zones_am_pm_month_names_and_compact_dates(frame):
    expected = {
        "10/2/17 10:56": datetime(2017, 10, 2, 10, 56),
        "10/2/69": datetime(1969, 10, 2),
        "2018-01-02T03:04:05Z": datetime(2018, 1, 2, 3, 4, 5),
        "1/25/2018 3:04 PM": datetime(2018, 1, 25, 15, 4),
        "1/25/2018 12:04:59 AM": datetime(2018, 1, 25, 0, 4, 59),
        "Jan 5 2018": datetime(2018, 1, 5),
        "15 Oct 2017 0:30": datetime(2017, 10, 15, 0, 30),
        "20180105": datetime(2018, 1, 5),
        **dict.fromkeys(
            [
                "jan 5 2018",
                "20180230",
                "1/25/2018 13:04 PM",
                "1/2/2018 24:00",
                "1/2/2018 ",
                "1/2/2018 |",
            ]
        ),
    }
    df = frame("text string, time string", [(text, text) for text in expected])
    assert dict(collect_rows(infer_and_parse_times(df, ["time"]))) == expected


def test_time_format_inference_includes_records_with_extra_fields(spark, tmp_path):
    files = deliveries(
        export(
            "order_items",
            [*"o1ps", "2018-01-02", 1, 2, 3],
            [*"o1ps", "x", "2018-01-02", 1, 2],
        )
    )
    report = guess_time_formats(spark, write_marketplace(tmp_path, export_files=files))
    assert collect_rows(report.select("n_present", "n_parsed")) == [(2, 1)]


def test_infers_time_format_per_file(spark, tmp_path):
    def make_items_export(*timestamps):
        return export("order_items", *[["o", 1, "p", "s", ts] for ts in timestamps])

    month_first = make_items_export(
        "1/13/2018 9:05", "2/1/2018 9:05", "2018-03-01", "soon", "NA"
    )
    files = deliveries(
        month_first, make_items_export("2/1/2018"), make_items_export("?")
    )
    report = guess_time_formats(
        spark, write_marketplace(tmp_path / "in", export_files=files), f"{tmp_path}/out"
    )
    assert_same_rows(
        report.drop("table_name", "column_name"),
        [
            (
                1,
                "M/d/yyyy H:m",
                "yyyy-M-d",
                False,
                4,
                2,
                3,
                datetime(2018, 1, 13, 9, 5),
                datetime(2018, 3, 1),
            ),
            (
                2,
                "d/M/yyyy",
                None,
                True,
                1,
                1,
                1,
                datetime(2018, 1, 2),
                datetime(2018, 1, 2),
            ),
            (3, None, None, False, 1, 0, 0, None, None),
        ],
    )
    parsed = spark.read.parquet(f"{tmp_path}/out/parsed").where("value LIKE '2/1/%'")
    assert_same_rows(
        parsed.select("file_id", "time"),
        [(1, datetime(2018, 2, 1, 9, 5)), (2, datetime(2018, 1, 2))],
    )


def test_time_format_inference_parses_values_that_fail_standard_formats(
    spark, sample_dir, tmp_path
):
    report = guess_time_formats(spark, sample_dir, str(tmp_path))
    baseline = {
        row.column_name: row
        for row in timestamp_parse_report(spark, sample_dir).collect()
    }
    for row in report.where("file_id IS NULL").collect():
        assert (row.time_format, row.n_in_format) == (
            "yyyy-M-d H:m:s",
            baseline[row.column_name].n_seconds,
        )
        assert 0 < row.n_present - row.n_parsed < baseline[row.column_name].n_unparsed
    parsed = spark.read.parquet(f"{tmp_path}/parsed")
    assert parsed.where("time IS NOT NULL").count() == sum(
        row.n_parsed for row in report.collect()
    )
