"""Tests that query plans scale to large, skewed data and that intermediate results survive executor loss."""

import os
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tidymart.cli import all_jobs
from tidymart.operators import joins, ordering
from tidymart.operators.profile import table_counts
from tidymart.sources.deliveries import (
    get_accepted_records,
    validate_files,
    load_split_files,
)
from tidymart.sources.files import write_json_atomically, read_json, get_shared_folder
from tidymart.sources.parquet import materialize, materialize_step
from tidymart.sources.tables import load

JOBS = all_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def make_skewed_df(session):
    """Return a DataFrame in which a third of the rows share one hot key and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return session.range(0, 9000, 1, 4).withColumn("key", key)


def max_partition_fraction(df, partition_id):
    sizes = [
        row["count"]
        for row in df.select(partition_id.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_spreads_hot_keys(spark_at_scale, how):
    skewed_df = make_skewed_df(spark_at_scale)
    lookup_df = spark_at_scale.range(5000).selectExpr("id AS key", "-id AS label")
    joined_df = joins.lookup(skewed_df, lookup_df, "key", how)
    assert_same_rows(
        joined_df,
        collect_rows(skewed_df.join(lookup_df, "key", how).select(joined_df.columns)),
    )
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.25


def test_detects_all_hot_keys_regardless_of_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4000")
    df = session.range(0, 400_000, 1, 4).selectExpr(
        "if(id % 2 = 0, id % 4000, id) AS key"
    )
    expected_df = session.range(0, 4000, 2).select(F.xxhash64("id"))
    assert set(joins.hot_key_hashes(df, ["key"])) == {
        key_hash for (key_hash,) in expected_df.collect()
    }


def test_lookup_rejects_mismatched_join_key_types(spark, frame):
    with pytest.raises(ValueError, match="same types on both sides"):
        joins.lookup(make_skewed_df(spark), frame("key int"), "key")


def test_broadcasts_only_tables_known_to_be_small(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**9).groupBy("id").count())
    assert not joins.fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int")
    )


def test_range_partition_splits_large_groups(spark_at_scale):
    partitioned_df = ordering.range_partition(
        make_skewed_df(spark_at_scale), [F.col("key"), F.col("id")]
    )
    assert max_partition_fraction(partitioned_df, F.col(ordering.SLICE)) < 0.25


def test_table_counts_uses_one_scan_and_one_hash_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(table_counts(load(spark, sample_dir, "geolocation")))
    assert count_nodes(plan, "Scan") == plan.count("hashpartitioning") == 1


def test_top_reviews_avoids_global_sort_and_prunes_comment_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["top_reviews"](spark, sample_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
        and "review_comment" not in plan
    )


def test_head_pushes_down_row_number_filter(spark, sample_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(row_no",
        plan_of(JOBS["head"](spark, sample_dir)),
    )


def test_delivery_parsing_pushes_down_filter_splits_once_and_avoids_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        get_accepted_records(
            validate_files(load_split_files(spark, sample_dir, ["shop_orders"])),
            "shop_orders",
        )
    )
    assert (
        "EqualTo(table_name,shop_orders)" in plan and count_nodes(plan, "Exchange") == 0
    )
    assert plan.count("transform(regexp_extract_all(text") == 1
    assert "regexp_extract_all" not in plan_of(
        JOBS["read_order_exports"](spark, sample_dir)
    )


def test_require_values_pushes_down_not_null_filter(spark, sample_dir, plan_of):
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp)]" in plan_of(
        JOBS["require_values"](spark, sample_dir)
    )


def test_value_counts_applies_partial_window_group_limit(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        JOBS["value_counts"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "flag_duplicates",
        "sort_reviews",
        "seller_scorecard",
        "buyer_cohorts",
        "foreign_key_check",
        "discover_join_keys",
    ],
)
def test_plans_avoid_python_udfs_cartesian_products_and_unchecked_broadcasts(
    spark_at_scale, awkward_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark_at_scale, awkward_dir))
    assert not re.search("Python|ExistingRDD|Cartesian|Broadcast", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_step_keeps_result_and_deletes_intermediate_tables(spark):
    before = set(os.listdir(get_shared_folder(spark)))
    result_df = materialize_step(
        spark, lambda: materialize(materialize(spark.range(3)).where("id > 0"))
    )
    assert_same_rows(result_df, [(1,), (2,)])
    assert len(set(os.listdir(get_shared_folder(spark))) - before) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    write_json_atomically(spark, f"{tmp_path}/entry.json", {"run": 1})
    with pytest.raises(FileExistsError):
        write_json_atomically(spark, f"{tmp_path}/entry.json", {"run": 2})
    assert read_json(spark, f"{tmp_path}/entry.json") == {"run": 1}
