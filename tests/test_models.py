"""Test models for holdout accuracy, data leakage and handling of degenerate input."""

import math
import shutil
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.made_up import add_row_numbers, write_marketplace
from tidymart.definitions import with_shared_views
from tidymart.operators.learning import LinearModel, area_under_roc, predict
from tidymart.operators.regression import least_squares
from tidymart.plans.models.buyers import predict_repeat_buyers, segment_buyers
from tidymart.plans.models.orders import predict_delivery_days, predict_low_review
from tidymart.plans.models.products import fit_freight_model, impute_product_weight


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def copy_tables_with_update(
    data_dir, folder, table_name, column, value, key_column, keys
):
    """Copy the tables to `folder`, setting `column` of `table_name` to `value` where `key_column` is in `keys`."""
    shutil.copytree(data_dir, folder, copy_function=shutil.copyfile)
    table = pq.read_table(folder / f"{table_name}.parquet")
    updated = pc.if_else(
        pc.is_in(table[key_column], pa.array(keys)),
        pa.scalar(value, table[column].type),
        table[column],
    )
    pq.write_table(
        table.set_column(table.column_names.index(column), column, updated),
        folder / f"{table_name}.parquet",
    )
    return str(folder)


def test_predicts_low_reviews_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = predict_low_review(spark, sample_dir, f"{tmp_path}/out")
    labels_sql = """SELECT order_id, order_purchase_timestamp >= '2018-07-01' AS is_test, review_score < 3 AS is_low
                FROM latest_orders JOIN order_scores USING (order_id) WHERE order_purchase_timestamp IS NOT NULL"""
    assert_matches_sql(
        predictions.drop("probability"), with_shared_views(labels_sql), sample_dir
    )

    holdout = to_pandas(predictions.where("is_test"))
    positive_scores, negative_scores = (
        holdout.probability[holdout.is_low == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.7
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/evaluation"), [(len(holdout), float(auc))]
    )

    column = "review_score"
    relabeled_dir = copy_tables_with_update(
        sample_dir,
        tmp_path / "in",
        "order_reviews",
        column,
        1.0,
        "order_id",
        holdout.order_id,
    )
    assert_same_rows(
        predict_low_review(spark, relabeled_dir).drop("is_low"),
        collect_rows(predictions.drop("is_low")),
    )


def test_predicts_delivery_days_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = predict_delivery_days(spark, sample_dir, f"{tmp_path}/out")
    labels_sql = """SELECT order_id, order_purchase_timestamp >= '2018-07-01' AS is_test,
                       CASE WHEN delivery_days >= 0 THEN delivery_days END AS actual_days
                FROM latest_orders WHERE order_purchase_timestamp IS NOT NULL"""
    assert_matches_sql(
        predictions.drop("predicted_days"), with_shared_views(labels_sql), sample_dir
    )

    labeled = to_pandas(predictions).dropna()
    holdout = labeled[labeled.is_test]
    train_median = labeled.actual_days[~labeled.is_test].median()
    model_mae, baseline_mae = (
        (holdout.actual_days - predicted).abs().mean()
        for predicted in (holdout.predicted_days, train_median)
    )
    assert model_mae <= 0.85 * baseline_mae
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/evaluation"),
        [(len(holdout), model_mae, baseline_mae)],
    )

    column = "order_delivered_customer_date"
    masked_dir = copy_tables_with_update(
        sample_dir,
        tmp_path / "in",
        "shop_orders",
        column,
        None,
        "order_id",
        holdout.order_id,
    )
    assert_same_rows(
        predict_delivery_days(spark, masked_dir).drop("actual_days"),
        collect_rows(predictions.drop("actual_days")),
    )


def test_imputes_masked_weights(spark, sample_dir, tmp_path):
    _, weights = run_sql(
        "SELECT row_no, product_weight_g FROM products WHERE product_weight_g > 0",
        sample_dir,
    )
    true_weights = dict(weights[::4])
    masked_dir = copy_tables_with_update(
        sample_dir,
        tmp_path / "in",
        "products",
        "product_weight_g",
        None,
        "row_no",
        list(true_weights),
    )
    rows = impute_product_weight(spark, masked_dir).collect()
    for row in rows:
        assert row.is_imputed == (row.product_weight_g is None)
        assert row.filled_weight_g == (
            row.predicted_weight_g if row.is_imputed else row.product_weight_g
        )
    errors = [
        abs(row.filled_weight_g / true_weights[row.row_no] - 1)
        for row in rows
        if row.row_no in true_weights
    ]
    assert len(errors) == len(true_weights) and np.median(errors) <= 0.35


@pytest.mark.parametrize(
    ("job", "name", "lowest", "highest"),
    [
        (predict_low_review, "probability", 0, 1),
        (predict_delivery_days, "predicted_days", 0, (date.max - date.min).days),
        (impute_product_weight, "predicted_weight_g", 1e-9, 1e9),
        (segment_buyers, "segment", 0, 4),
    ],
)
def test_edge_case_predictions_are_within_bounds(
    spark, awkward_dir, empty_dir, job, name, lowest, highest
):
    values = [row[name] for row in job(spark, awkward_dir).collect()]
    assert values and all(lowest <= value <= highest for value in values)
    assert collect_rows(job(spark, empty_dir)) == []


def test_predictions_fall_back_to_defaults_without_training_data(spark, tmp_path):
    data_dir = write_marketplace(
        tmp_path,
        shop_orders=add_row_numbers(
            [("o", "c", None, "2018-07-01", None, None, None, None)]
        ),
        order_reviews=add_row_numbers([("r", "o", 2.9, None, None, None, None)]),
        products=add_row_numbers([("p", "toys", 1, 1, 1, 0, 1, 1, 1)]),
    )
    assert collect_rows(predict_low_review(spark, data_dir)) == [("o", True, True, 0.5)]
    assert collect_rows(predict_delivery_days(spark, data_dir)) == [
        ("o", True, None, 0.0)
    ]
    assert collect_rows(impute_product_weight(spark, data_dir)) == [
        (1, 0, False, None, 0.0)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_freight_model_matches_numpy_lstsq(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training_sql = """FROM (SELECT freight_value, 1, price, product_weight_g / 1000,
                           product_length_cm * product_height_cm * product_width_cm / 1000
                    FROM order_items_n JOIN first_products USING (product_id)) WHERE COLUMNS(*) IS NOT NULL"""
    rows = np.array(run_sql(with_shared_views(training_sql), data_dir)[1])
    coefficients, [residual], *_ = np.linalg.lstsq(rows[:, 1:], rows[:, 0])
    r_squared = 1 - residual / len(rows) / rows[:, 0].var()
    terms = zip(
        ["intercept", "price", "weight_kg", "volume_l"], coefficients, strict=True
    )
    assert_same_rows(
        fit_freight_model(spark, data_dir),
        [(*term, len(rows), r_squared) for term in terms],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 5.0, 1.0)],
        [(math.sin(x), x / 10, 0.1) for x in range(9)],
        [(math.sin(x), x / 10, 3 * x / 7 + 1) for x in range(9)],
    ],
    ids=["no rows", "too few rows", "constant feature", "dependent features"],
)
def test_rank_deficient_fit_returns_null_coefficients(frame, rows):
    fit = least_squares(frame("y double, a double, b double", rows), "y", ["a", "b"])
    assert collect_rows(fit) == [
        (term, None, len(rows), None) for term in ("intercept", "a", "b")
    ]


def test_auc_gives_tied_scores_half_credit(frame):
    df = frame(
        "hit boolean, p double", [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    )
    assert area_under_roc(df, "hit", "p").first() == (4, 0.875)
    assert area_under_roc(df.where("hit"), "hit", "p").first() == (2, None)


def test_buyer_segments_explain_most_of_the_variance(spark, sample_dir):
    segments = segment_buyers(spark, sample_dir)
    rfm_sql = """SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders,
                         (max(max(day)) OVER () - max(day))::INT AS recency_days,
                         coalesce(sum(payment_value) FILTER (payment_value > 0), 0) AS spent
                  FROM (SELECT *, order_purchase_timestamp::DATE AS day FROM latest_orders)
                  JOIN first_customers USING (customer_id) LEFT JOIN order_payments_d USING (order_id)
                  WHERE day IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY 1"""
    assert_matches_sql(segments.drop("segment"), with_shared_views(rfm_sql), sample_dir)

    buyers = to_pandas(segments)
    log_rfm = np.log1p(buyers[["n_orders", "recency_days", "spent"]])
    unexplained_variance = (
        (log_rfm - log_rfm.groupby(buyers.segment).transform("mean")) ** 2
    ).mean() / log_rfm.var(ddof=0)
    assert set(buyers.segment) == set(range(5)) and unexplained_variance.mean() <= 0.5


def test_linear_model_fits_one_coefficient_per_category_and_numeric_feature(
    frame, tmp_path
):
    categories = [None, "", *[f"kind {i}" for i in range(300)]]
    rows = [
        (category, size, i % 17 + 2.0 * (size or 0))
        for i, category in enumerate(categories)
        for size in (None, 3.0)
    ]
    schema = "kind string, size double, label double"
    LinearModel("gaussian", ["kind", "size"], penalty=1e-6).fit(
        frame(schema, rows), f"{tmp_path}/model"
    )
    *fitted, unseen = predict(
        frame(schema, [*rows, ("unseen", 1.0, 0.0)]), f"{tmp_path}/model"
    ).collect()
    assert (
        max(abs(row.prediction - row.label) for row in fitted) < 0.001
        and 2 < unseen.prediction < 18
    )


def test_fit_raises_when_not_converged(frame, tmp_path):
    train_df = frame(
        "size double, label double",
        [(float(i), float(i % 7 < i / 9)) for i in range(60)],
    )
    with pytest.raises(ArithmeticError, match="not converged after 2 iterations"):
        LinearModel("binomial", ["size"], max_iterations=2).fit(
            train_df, f"{tmp_path}/model"
        )
    assert not (tmp_path / "model").exists()


def test_delivery_times_over_one_year_are_not_clipped(spark, tmp_path):
    orders = add_row_numbers(
        [
            (order_id, "c", "delivered", "2017-01-01", None, None, "2019-01-01", None)
            for order_id in "ab"
        ]
    )
    predictions = predict_delivery_days(
        spark, write_marketplace(tmp_path, shop_orders=orders)
    )
    assert_same_rows(predictions.select("predicted_days"), [(730.0,)] * 2)


def test_predicts_repeat_buyers_without_leaking_future_orders(
    spark, sample_dir, tmp_path
):
    predictions = predict_repeat_buyers(spark, sample_dir, f"{tmp_path}/out")
    labels_sql = """SELECT customer_unique_id, count(*) FILTER (order_purchase_timestamp < '2018-07-01') AS n_orders,
                       bool_or(order_purchase_timestamp::DATE BETWEEN '2018-07-01' AND '2018-12-27') AS buys_again
                FROM latest_orders JOIN first_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL
                GROUP BY customer_unique_id HAVING n_orders > 0"""
    assert_matches_sql(
        predictions.drop("probability"), with_shared_views(labels_sql), sample_dir
    )

    buyers = to_pandas(predictions)
    brier_score = ((buyers.probability - buyers.buys_again) ** 2).mean()
    baseline_score = buyers.buys_again.var(ddof=0)
    assert brier_score <= 1.03 * baseline_score
    evaluation = spark.read.parquet(f"{tmp_path}/out/evaluation")
    assert_same_rows(
        evaluation, [(len(buyers), float(brier_score), float(baseline_score))]
    )

    future_orders_sql = with_shared_views(
        "SELECT order_id FROM latest_orders WHERE order_purchase_timestamp >= '2018-07-01'"
    )
    order_ids = [order_id for (order_id,) in run_sql(future_orders_sql, sample_dir)[1]]
    masked_dir = copy_tables_with_update(
        sample_dir,
        tmp_path / "in",
        "shop_orders",
        "customer_id",
        None,
        "order_id",
        order_ids,
    )
    masked_predictions = predict_repeat_buyers(spark, masked_dir)
    assert_same_rows(
        masked_predictions.drop("buys_again"),
        collect_rows(predictions.drop("buys_again")),
    )
