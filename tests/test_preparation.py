"""Tests for the table jobs and the full pipeline: reports, input formats, reruns, resumed runs and failures."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.made_up import (
    NAN,
    generate_edge_case_marketplace,
    to_delimited_text,
    add_row_numbers,
    write_marketplace,
)
from tidymart.cli import main
from tidymart.definitions import load_sql_definition
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.validation import DataError
from tidymart.plans.preparation import accounting, run, storing, tables
from tidymart.plans.preparation.categories import translate_categories
from tidymart.plans.preparation.reviews import top_reviews
from tidymart.sources.tables import load

SELLERS = add_row_numbers(
    [
        ("a", 1, "x", "AA"),
        ("a", 1, "x", "AA"),
        ("b", 2, "N/A", "AA"),
        ("a", 1, "X", "AA"),
    ]
)


def make_order(order_id, purchased_at, approved_at=None):
    return order_id, "c", "created", purchased_at, approved_at, None, None, None


def make_review(review_id, score, answered_at=None):
    return review_id, "o", score, None, "fine", None, answered_at


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_metric_by_column(df, metric):
    return dict(df.select("column_name", metric).collect())


def test_audit_writes_only_reports(spark, awkward_dir, tmp_path):
    metrics_df = tables.audit_customers(spark, awkward_dir, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {
        "preview",
        "counts",
        "columns",
        "statistics",
        "metrics",
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/metrics"), collect_rows(metrics_df)
    )
    preview_df = spark.read.parquet(f"{tmp_path}/preview")
    assert_matches_sql(
        preview_df, "FROM shop_customers ORDER BY row_no LIMIT 5", awkward_dir
    )
    assert (
        get_metric_by_column(spark.read.parquet(f"{tmp_path}/columns"), "data_type")
        == TABLE_SCHEMAS["shop_customers"].types
    )


def test_clean_sellers_reports_shape_after_each_step(spark, tmp_path):
    cleaned_df = tables.clean_sellers(
        spark, write_marketplace(tmp_path / "in", sellers=SELLERS), f"{tmp_path}/out"
    )
    assert_same_rows(cleaned_df, [SELLERS[0], SELLERS[3]])
    steps_df = (
        spark.read.parquet(f"{tmp_path}/out/steps")
        .orderBy("step_no")
        .select("step", "n_rows", "n_columns")
    )
    assert collect_rows(steps_df) == [
        ("read", 4, 4),
        ("drop_incomplete", 3, 4),
        ("drop_duplicates", 2, 4),
    ]


def test_clean_orders_deduplicates_and_counts_missing_before_parsing(spark, tmp_path):
    rows = [make_order("a", "2018-1-2 3:04:05", "soon")] * 2
    rows += [make_order("a", "2018-01-02 03:04:05", "soon"), make_order("b", "2018")]
    data_dir = write_marketplace(tmp_path / "in", shop_orders=add_row_numbers(rows))
    cleaned_df = tables.clean_orders(spark, data_dir, f"{tmp_path}/out")
    timestamps_df = cleaned_df.select("row_no", "order_purchase_timestamp_clean")
    assert_same_rows(
        timestamps_df, [(1, "2018-01-02 03:04:05"), (3, "2018-01-02 03:04:05")]
    )

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}")

    assert read_output("parsed").count() == 3 and read_output("repeats").first() == (0,)
    assert (
        get_metric_by_column(read_output("missing"), "n_missing")["order_approved_at"]
        == 1
    )
    assert (
        get_metric_by_column(read_output("missing"), "n_missing")[
            "order_estimated_delivery_date"
        ]
        == 3
    )
    assert (
        get_metric_by_column(read_output("columns"), "n_missing")[
            "order_estimated_delivery_date"
        ]
        == 4
    )
    assert (
        get_metric_by_column(read_output("parse_losses"), "n_unparsed")[
            "order_approved_at"
        ]
        == 2
    )


def test_clean_reviews_sorts_by_score_desc_and_counts_missing_after_parsing(
    spark_at_scale, tmp_path
):
    rows = add_row_numbers(
        [make_review(f"r{i % 60}", i % 7 + 0.5, "soon") for i in range(90)]
    )
    tables.clean_reviews(
        spark_at_scale,
        write_marketplace(tmp_path / "in", order_reviews=rows),
        f"{tmp_path}/out",
    )
    _, written_rows = run_sql(
        f"SELECT -review_score, row_no FROM '{tmp_path}/out/table/*.parquet'",
        str(tmp_path),
    )
    assert written_rows == sorted((-int(row[3]), row[0]) for row in rows[:60])
    top_df = spark_at_scale.read.parquet(f"{tmp_path}/out/top")
    assert [row.row_no for row in top_df.collect()] == [
        row_no for _, row_no in written_rows[:5]
    ]
    n_missing = get_metric_by_column(
        spark_at_scale.read.parquet(f"{tmp_path}/out/missing"), "n_missing"
    )
    assert (
        n_missing["review_answer_timestamp"] == n_missing["review_comment_title"] == 90
        and n_missing["review_comment_message"] == 0
    )


@pytest.mark.parametrize("score", [None, NAN, float("inf")])
def test_invalid_score_in_duplicate_review_fails_before_writing(spark, tmp_path, score):
    data_dir = write_marketplace(
        tmp_path / "in",
        order_reviews=add_row_numbers([make_review("r", 5.0), make_review("r", score)]),
    )
    with pytest.raises(DataError, match="'row_no': 2"):
        tables.clean_reviews(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(DataError):
        top_reviews(spark, data_dir)


def test_duplicate_category_translation_raises(spark, tmp_path):
    with pytest.raises(DataError, match="repeated key.*toys"):
        translate_categories(
            spark,
            write_marketplace(
                tmp_path, category_translation=[("toys", "a"), ("toys", "b")]
            ),
        )


def test_quarantine_preserves_raw_rows(spark, tmp_path):
    accounting.rejected_rows(
        spark, write_marketplace(tmp_path / "in", sellers=SELLERS), f"{tmp_path}/out"
    )
    expected = [(*SELLERS[1], "duplicate", 1), (*SELLERS[2], "incomplete", None)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/sellers"), expected)


def test_delimited_and_parquet_inputs_give_same_results(spark, awkward_dir, tmp_path):
    rows_by_table = generate_edge_case_marketplace()
    for index, (name, schema) in enumerate(TABLE_SCHEMAS.items()):
        records = [
            schema.columns,
            *[row[1:] for row in sorted(rows_by_table[name], key=lambda row: row[0])],
        ]
        (tmp_path / f"{name}.csv").write_bytes(
            to_delimited_text(records, ",\t"[index % 2], "\r\n").encode()
        )
    summary_df = run.prepare_all(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(summary_df, load_sql_definition(run.prepare_all), awkward_dir)
    reviews_df = run.read_prepared(spark, f"{tmp_path}/out", "order_reviews").drop(
        "row_no"
    )
    assert_matches_sql(
        reviews_df,
        f"SELECT * EXCLUDE (row_no) FROM ({load_sql_definition(tables.clean_reviews)})",
        awkward_dir,
    )


def test_rerun_overwrites_output(spark, awkward_dir, tmp_path):
    run.prepare_all(spark, awkward_dir, f"{tmp_path}/out", ["sellers", "products"])
    run.prepare_all(
        spark,
        write_marketplace(tmp_path / "in", sellers=SELLERS),
        f"{tmp_path}/out",
        ["sellers"],
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/summary")) == [
        ("sellers", 4, 2, 1, 1)
    ]
    assert run.read_prepared(spark, f"{tmp_path}/out", "sellers").count() == 2


@pytest.mark.parametrize("foreign", ["table", "table/notes.txt"])
def test_does_not_overwrite_unrelated_files(spark, awkward_dir, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("mine")
    with pytest.raises(FileExistsError, match="will not be replaced"):
        tables.clean_sellers(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / foreign).read_text() == "mine"


def test_errors_name_unknown_tables_and_missing_columns(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match=r"Unknown tables \['invoices'\]"):
        run.prepare_all(spark, awkward_dir, str(tmp_path), ["invoices"])
    with pytest.raises(
        ValueError,
        match=r"Table products lacks the columns \['product_id', 'product_category_name'",
    ):
        run.prepare_tables(
            spark, {"products": f"{awkward_dir}/sellers.parquet"}, str(tmp_path)
        )
    with pytest.raises(FileNotFoundError, match="holds no table sellers"):
        run.prepare_all(spark, str(tmp_path), tables=["sellers"])
    assert not get_file_mtimes(tmp_path)


def test_requires_all_schema_columns_by_default(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_id,seller_city\na,x\n")
    with pytest.raises(
        ValueError,
        match=r"lacks the columns \['seller_zip_code_prefix', 'seller_state'\]",
    ):
        tables.clean_sellers(spark, str(tmp_path))
    summary_df = run.prepare_tables(
        spark,
        {"sellers": f"{tmp_path}/sellers.csv"},
        f"{tmp_path}/out",
        whole_layout=False,
    )
    assert collect_rows(summary_df) == [("sellers", 1, 1, 0, 0)]


def test_resume_detects_modified_input_file(spark, tmp_path):
    inputs = {
        "sellers": f"{write_marketplace(tmp_path / 'in', sellers=SELLERS[:1])}/sellers.parquet"
    }
    run.prepare_tables(spark, inputs, f"{tmp_path}/out")
    write_marketplace(tmp_path / "in", sellers=SELLERS)
    assert collect_rows(
        run.prepare_tables(spark, inputs, f"{tmp_path}/out", resume=True)
    ) == [("sellers", 4, 2, 1, 1)]


def test_timestamp_format_inference_is_opt_in(spark, tmp_path):
    orders = add_row_numbers(
        [
            make_order("a", "10/2/2017 10:56", "10/2/17"),
            make_order("b", "25/2/2017 1:00", "NA"),
        ]
    )
    reviews = add_row_numbers([make_review("r", 5.0, "Jan 5 2018")])
    data_dir = write_marketplace(
        tmp_path / "in", shop_orders=orders, order_reviews=reviews
    )
    assert tables.clean_orders(spark, data_dir).isEmpty()
    options = f"--data-dir {data_dir} --tables shop_orders order_reviews --guess-times --output {tmp_path}/out"
    main(["prepare", *options.split()])
    timestamps_df = run.read_prepared(spark, f"{tmp_path}/out", "shop_orders").select(
        TABLE_SCHEMAS["shop_orders"].times[:2]
    )
    assert_same_rows(
        timestamps_df,
        [
            (datetime(2017, 2, 10, 10, 56), datetime(2017, 10, 2)),
            (datetime(2017, 2, 25, 1), None),
        ],
    )
    answered_at = (
        run.read_prepared(spark, f"{tmp_path}/out", "order_reviews")
        .first()
        .review_answer_timestamp
    )
    assert answered_at == datetime(2018, 1, 5)


def test_parquet_without_row_numbers_is_read_in_file_order(spark, tmp_path):
    (tmp_path / "sellers.parquet").mkdir()
    for name, rows in {"b": SELLERS[1:], "a": SELLERS[:1]}.items():
        records = [
            dict(zip(TABLE_SCHEMAS["sellers"].columns, row[1:], strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records),
            tmp_path / "sellers.parquet" / f"{name}.parquet",
        )
    assert_same_rows(
        tables.clean_sellers(spark, str(tmp_path)), [SELLERS[0], SELLERS[3]]
    )


def test_resume_reprocesses_only_incomplete_or_changed_tables(
    spark, awkward_dir, empty_dir, tmp_path
):
    inputs = run.find_inputs(spark, awkward_dir, ["sellers", "products", "shop_orders"])
    output = str(tmp_path)
    full_run_summary = collect_rows(run.prepare_tables(spark, inputs, output))

    def interrupt_on_orders(table, stored):
        if table == "shop_orders":
            raise run.StopRun

    with pytest.raises(run.StopRun):
        run.prepare_tables(
            spark,
            inputs | {"products": f"{empty_dir}/products.parquet"},
            output,
            on_stored=interrupt_on_orders,
        )
    with pytest.raises(run.IncompleteTableError):
        run.read_prepared(spark, output, "shop_orders")

    sellers_mtimes = get_file_mtimes(tmp_path / "sellers")
    assert_same_rows(
        run.prepare_tables(spark, inputs, output, resume=True), full_run_summary
    )
    assert get_file_mtimes(tmp_path / "sellers") == sellers_mtimes
    runs = dict(
        run.prepared_status(spark, output)
        .select("table_name", "finished_in_run")
        .collect()
    )
    assert (
        runs["sellers"],
        runs["products"],
        runs["shop_orders"],
        runs["geolocation"],
    ) == (2, 3, 3, None)


def test_reloading_month_overwrites_only_its_partition(spark, tmp_path):
    def make_orders_df(name, *rows):
        return load(
            spark,
            write_marketplace(tmp_path / name, shop_orders=add_row_numbers(rows)),
            "shop_orders",
        )

    folder = f"{tmp_path}/out"
    storing.store_orders(
        make_orders_df("old", make_order("gone", "2017-05-05")), folder
    )
    storing.store_orders(
        make_orders_df(
            "first", make_order("a", "2018-01-31"), make_order("b", "2018-02-01")
        ),
        folder,
    )
    january_mtimes = get_file_mtimes(f"{folder}/purchase_month=2018-01")
    written_df = storing.store_orders(
        make_orders_df(
            "second", make_order("x", "2018-01-05"), make_order("c", "2018-2-9")
        ),
        folder,
        "2018-02",
    )
    assert_same_rows(
        written_df.select("purchase_month", "order_id"),
        [("2018-01", "a"), ("2018-02", "c")],
    )
    assert (
        january_mtimes
        and get_file_mtimes(f"{folder}/purchase_month=2018-01") == january_mtimes
    )


def test_cli_prepare_accepts_custom_file_name_and_time_format(spark, tmp_path, capsys):
    header = [*TABLE_SCHEMAS["shop_orders"].columns, "gift note"]
    rows = [header, make_order("a", "25/1/2018"), make_order("b", "2018-01-25")]
    (tmp_path / "export.txt").write_text(to_delimited_text(rows, "\t"))
    options = f"--input shop_orders={tmp_path}/export.txt --format tsv --time-format d/M/yyyy --output {tmp_path}/out"
    main(["prepare", *options.split()])
    assert "shop_orders" in capsys.readouterr().out
    cleaned_df = run.read_prepared(spark, f"{tmp_path}/out", "shop_orders")
    assert collect_rows(cleaned_df.select("order_purchase_timestamp", "gift note")) == [
        (datetime(2018, 1, 25), None)
    ]


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert "clean_sellers" in capsys.readouterr().out
    main(
        ["run", "duplicate_count", "--data-dir", awkward_dir, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(f"{tmp_path}/result").first().n_duplicates > 0
