"""Test that incremental and streaming jobs are independent of batch boundaries and recover from failures."""

import os
import statistics
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import NAN, deliveries, write_marketplace
from tidymart.definitions import load_sql_definition
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.operators.duplicates import last_per_key
from tidymart.operators.frames import create_small_df
from tidymart.plans.incremental import orders, profiles
from tidymart.sources.batches import split_into_batches
from tidymart.sources.keyed_table import KeyedTable
from tidymart.sources.tables import load_raw
from tidymart.streaming import cleaning, counts, ingest, matching
from tidymart.streaming.state import read_counts


def make_order(row_no, order_id, purchased_at):
    return row_no, order_id, "c", "created", purchased_at, None, None, None, None


def make_review(row_no, review_id, score, answered_at=None):
    return row_no, review_id, "o", score, None, None, None, answered_at


class StreamFixture:
    """A Parquet-backed streaming source for one table that tests can append rows to."""

    def __init__(self, spark, folder, table):
        self.spark, self.folder = spark, folder / table
        self.schema = ", ".join(
            ["row_no bigint", *map(" ".join, TABLE_SCHEMAS[table].types.items())]
        )
        self.folder.mkdir()

    def add(self, *rows):
        create_small_df(self.spark, rows, self.schema).write.mode("append").parquet(
            str(self.folder)
        )
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


def remove_last_commit(folder):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(folder, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), ["key"], lambda df: last_per_key(df, ["key"])
    )


def test_small_upserts_bound_layer_count_without_rewriting_base_layer(table, frame):
    def get_layers():
        return {Path(file).parent for file in table.read().inputFiles()}

    table.upsert(
        frame("row_no int, key int", [(0, key) for key in [None, *range(1000)]])
    )
    base_layers = get_layers()
    for row_no, key in enumerate([1, 2, None, 1, 2000, 3, 4, 1], 1):
        table.upsert(frame("row_no int, key int", [(row_no, key)]))
        assert base_layers < get_layers() and len(get_layers()) <= 3
    expected = dict.fromkeys(range(1000), 0) | {
        1: 8,
        2: 2,
        None: 3,
        2000: 5,
        3: 6,
        4: 7,
    }
    assert_same_rows(table.read().select("key", "row_no"), expected.items())
    n_active = len(get_layers())
    n_unused = len(table.unused_layers())
    table.compact()
    assert_same_rows(table.read().select("key", "row_no"), expected.items())
    assert len(get_layers()) == 1 and len(table.unused_layers()) == n_active + n_unused


def test_failed_upsert_preserves_previous_snapshot(table, frame):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(frame("row_no int, key int", [(1, 1)]))
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            snapshot_df.withColumn("row_no", F.raise_error("lost").cast("int"))
        )
    assert collect_rows(table.read()) == [(1, 1)]
    table.upsert(frame("row_no int, key int", [(2, 1)]))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [(1, 1)],
        [(2, 1)],
    )


def test_merge_orders_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    batches = split_into_batches(load_raw(spark, awkward_dir, "shop_orders"), 4)
    for batch_id in (3, 1, 3, 0, 2):
        orders.merge_orders(batches[batch_id], batch_id, str(tmp_path))
    merged_df = orders.latest_orders(spark, str(tmp_path)).read()
    assert_matches_sql(
        merged_df, load_sql_definition(orders.merge_order_updates), awkward_dir
    )


def test_rejected_orders_are_quarantined_once_and_unchanged(spark, tmp_path):
    rows = [
        make_order(1, "NA", "2018-01-01"),
        make_order(2, "a", ""),
        make_order(3, "a", "soon"),
        make_order(0, "a", "2018-01-01"),
    ]
    data_dir = write_marketplace(tmp_path / "in", shop_orders=rows)
    merged_df = orders.merge_order_updates(
        spark, data_dir, f"{tmp_path}/out", n_batches=1
    )
    assert collect_rows(merged_df.select("order_id", "row_no")) == [("a", 0)]
    expected = [
        (*rows[0], "no_order_id", 0),
        (*rows[1], "no_purchase_time", 0),
        (*rows[2], "bad_purchase_time", 0),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), expected)


def test_batch_summaries_are_overwritten_and_combined_without_precision_loss(
    spark, frame, tmp_path
):
    batches = [
        (0, [5.0]),
        (1, [1e9 + 0.25, None]),
        (2, []),
        (3, [NAN]),
        (0, [1e9 + 0.5, 1e9 + 1.5]),
    ]
    for batch_id, values in batches:
        profiles.store_batch_summary(
            frame("x double", [(x,) for x in values]), batch_id, ["x"], str(tmp_path)
        )
    expected = (
        "x",
        5,
        2,
        3,
        1e9 + 0.75,
        statistics.stdev([0.25, 0.5, 1.5]),
        1e9 + 0.25,
        1e9 + 1.5,
    )
    assert_same_rows(profiles.combined_profile(spark, str(tmp_path)), [expected])


def test_rerun_with_different_batch_count_does_not_double_count(
    spark, awkward_dir, tmp_path
):
    profiles.merge_profile_batches(spark, awkward_dir, str(tmp_path), n_batches=5)
    profile_df = profiles.merge_profile_batches(
        spark, awkward_dir, str(tmp_path), n_batches=3
    )
    assert [row.n_rows for row in profile_df.collect()] == [200] * 3


def test_order_rows_are_emitted_exactly_once_across_restarts_and_replays(
    spark, tmp_path
):
    source = StreamFixture(spark, tmp_path, "shop_orders")
    output_dir = f"{tmp_path}/out"
    cleaning.start_order_cleaning(
        source.add(make_order(5, None, "2018-01-02")), output_dir
    ).awaitTermination()
    remove_last_commit(output_dir)
    stream = source.add(
        make_order(1, "NA", "2018-01-02"),
        make_order(2, None, "2018-1-2"),
        make_order(3, "b", "soon"),
    )
    cleaning.start_order_cleaning(stream, output_dir).awaitTermination()
    output_df = spark.read.parquet(f"{output_dir}/table").select(
        "order_id", "order_purchase_timestamp"
    )
    assert collect_rows(output_df) == [(None, datetime(2018, 1, 2))] * 2


def test_late_review_with_lower_row_no_is_kept_and_invalid_score_fails_batch(
    spark, tmp_path
):
    source = StreamFixture(spark, tmp_path, "order_reviews")
    output_dir = f"{tmp_path}/out"
    query = cleaning.start_review_cleaning(
        source.add(make_review(9, "r", 5.0)), output_dir, interval="100 milliseconds"
    )
    query.processAllAvailable()
    source.add(make_review(2, "r", 1.9))
    query.processAllAvailable()
    query.stop()
    invalid_stream = source.add(make_review(3, "new", 4.0), make_review(4, "new", NAN))
    with pytest.raises(StreamingQueryException, match="review_score is missing"):
        cleaning.start_review_cleaning(invalid_stream, output_dir).awaitTermination()
    assert collect_rows(cleaning.get_review_table(spark, output_dir).read()) == [
        (2, "r", "o", 1, None, None)
    ]


def test_daily_counts_handle_late_and_replayed_rows(spark, tmp_path):
    source = StreamFixture(spark, tmp_path, "shop_orders")
    output_dir = f"{tmp_path}/out"
    initial_stream = source.add(
        make_order(1, "a", "2017-10-15 00:30"), make_order(2, "b", "2018-12-31")
    )
    counts.start_daily_orders(initial_stream, output_dir).awaitTermination()
    assert_same_rows(
        read_counts(spark, output_dir, counts.DATE_COLUMN),
        [(date(2017, 10, 15), 1, 1), (date(2018, 12, 31), 1, 1)],
    )
    remove_last_commit(output_dir)
    late_stream = source.add(
        make_order(3, "a", "2017-10-15"),
        make_order(4, "c", "2017-10-15"),
        make_order(5, None, "2017-10-15"),
    )
    counts.start_daily_orders(late_stream, output_dir).awaitTermination()
    assert_same_rows(
        read_counts(spark, output_dir, counts.DATE_COLUMN),
        [(date(2017, 10, 15), 4, 2), (date(2018, 12, 31), 1, 1)],
    )


def test_review_is_joined_to_late_arriving_order(spark, tmp_path):
    order_source = StreamFixture(spark, tmp_path, "shop_orders")
    review_source = StreamFixture(spark, tmp_path, "order_reviews")
    reviews = review_source.add(
        make_review(1, None, 4.5, "2018-01-02"),
        make_review(2, "early", 1.0, "2018-01-01"),
    )
    matching.start_review_matching(
        order_source.add(), reviews, f"{tmp_path}/out"
    ).awaitTermination()
    purchases = order_source.add(
        make_order(1, "o", "2018-01-02"), make_order(2, "o", "2018-1-2")
    )
    reviews = review_source.add(make_review(3, "NA", 4.0, "2018-01-02 00:00"))
    matching.start_review_matching(
        purchases, reviews, f"{tmp_path}/out"
    ).awaitTermination()
    remove_last_commit(f"{tmp_path}/out")
    matching.start_review_matching(
        purchases, reviews, f"{tmp_path}/out"
    ).awaitTermination()
    assert collect_rows(matching.read_matches(spark, f"{tmp_path}/out")) == [
        ("o", None, 4, *[datetime(2018, 1, 2)] * 2)
    ]


def test_join_key_skewed_on_both_sides_is_spread_across_tasks_with_one_state_operator(
    spark_at_scale, tmp_path
):
    purchases = [
        make_order(minute, "o", f"2018-01-01 0:{minute}") for minute in range(60)
    ]
    reviews = [
        make_review(row_no, f"r{row_no}", 5.0, "2018-01-02") for row_no in range(200)
    ]
    rows_by_table = {"shop_orders": purchases, "order_reviews": reviews}
    streams = [
        StreamFixture(spark_at_scale, tmp_path, name).add(*rows, *rows)
        for name, rows in rows_by_table.items()
    ]
    query = matching.start_review_matching(
        *streams, f"{tmp_path}/out", state_partitions=5, slice_rows=10
    )
    query.awaitTermination()
    assert [
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    ] == [5]
    task_counts_df = (
        spark_at_scale.read.parquet(f"{tmp_path}/out/table")
        .groupBy("_metadata.file_name")
        .count()
    )
    row_counts = [row["count"] for row in task_counts_df.collect()]
    assert sum(row_counts) == 60 * 200 and max(row_counts) < 0.35 * sum(row_counts)


def test_file_routing_is_idempotent_on_batch_replay(spark, tmp_path):
    # Both files are synthetic; the second has an invalid header.
    files = deliveries(
        ("sellers", ",".join(TABLE_SCHEMAS["sellers"].columns) + "\ns,007,NA"),
        ("products", "a;b"),
    )
    data_dir = write_marketplace(tmp_path / "in", export_files=files)
    output_dir = f"{tmp_path}/out"
    ingest.stream_export_ingest(spark, data_dir, output_dir, n_batches=1)
    remove_last_commit(output_dir)
    ledger_df = ingest.stream_export_ingest(spark, data_dir, output_dir, n_batches=1)
    assert_same_rows(
        ledger_df, [(1, "sellers", "loaded", 1, 2), (2, "products", "bad_header", 0, 0)]
    )
    assert collect_rows(spark.read.parquet(f"{output_dir}/tables/sellers")) == [
        (1, 1, "s", "007", None, None, 0)
    ]
    assert collect_rows(spark.read.parquet(f"{output_dir}/quarantine")) == [
        (*files[1], "bad_header", 0)
    ]


def test_folder_ingest_picks_up_old_and_empty_files_and_cleans_up_temp_checkpoints(
    spark, tmp_path
):
    landing_dir = tmp_path / "inbox"
    header = "\t".join(TABLE_SCHEMAS["sellers"].columns)
    landing_dir.mkdir()
    (landing_dir / "products.csv").touch()
    initial_checkpoints = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    for seller_id, mtime in {"a": 1_500_000_000, "b": 1_400_000_000}.items():
        path = landing_dir / f"sellers {seller_id}.csv"
        path.write_text(f"{header}\n{seller_id}\t1\tx\tAA\n")
        os.utime(path, (mtime, mtime))
        ingest.start_folder_ingest(
            spark, str(landing_dir), f"{tmp_path}/out"
        ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/tables/sellers").select("seller_id"),
        [("a",), ("b",)],
    )
    ledger_df = spark.read.parquet(f"{tmp_path}/out/ledger").select(
        "table_name", "status"
    )
    assert_same_rows(
        ledger_df,
        [("sellers", "loaded"), ("sellers", "loaded"), ("products", "bad_header")],
    )
    assert (
        set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == initial_checkpoints
    )


def test_backfill_cannot_resume_with_different_batch_count_or_input(
    spark, empty_dir, awkward_dir, tmp_path
):
    cleaning.stream_clean_reviews(spark, empty_dir, str(tmp_path), n_batches=1)
    with pytest.raises(ValueError, match="cut into 1 batches"):
        cleaning.stream_clean_reviews(spark, empty_dir, str(tmp_path), n_batches=2)
    with pytest.raises(ValueError, match="a backfill of other rows"):
        cleaning.stream_clean_reviews(spark, awkward_dir, str(tmp_path), n_batches=1)
