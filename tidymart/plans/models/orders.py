"""Order-level models, trained on earlier purchases and tested on later ones.

Features are stateless functions of a single order, so test data cannot leak into training. Each job
writes its ``model``, the ``predictions`` of that saved model and their ``evaluation``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.times import days_between
from tidymart.layouts import DELIVERED, ESTIMATED, PURCHASED
from tidymart.operators.distributions import quantiles
from tidymart.operators.joins import lookup
from tidymart.operators.learning import LinearModel, area_under_roc, predict
from tidymart.plans.marketplace import Marketplace, delay_days, delivery_days
from tidymart.plans.sales.delivery import LOW_SCORE_BELOW
from tidymart.sources.parquet import materialize
from tidymart.sources.tables import ResultFolder

TEST_START_DATE = date(2018, 7, 1)
MAX_PLAUSIBLE_DAYS = 365


def _clamp(value: Column, low: float, high: float) -> Column:
    return (
        F.when(value < low, low)
        .when(value > high, high)
        .otherwise(value)
        .cast("double")
    )


def _is_test(test_from: date) -> Column:
    return F.col(PURCHASED).cast("date") >= F.lit(test_from)


def predict_low_review(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = TEST_START_DATE,
    longest_days: float = MAX_PLAUSIBLE_DAYS,
    linear_delay_days: float = 30,
) -> DataFrame:
    """Predict each reviewed order's ``probability`` of a score below 3 from its status, timestamps and items.

    Outliers are clamped rather than dropped, so that a bad timestamp cannot dominate the model. Durations are capped
    at ``longest_days``, and a delay contributes linearly up to ``linear_delay_days`` and logarithmically beyond that.
    """
    market = Marketplace(spark, data_dir)
    items = market.table("order_items").groupBy("order_id")
    items = items.agg(
        F.count("*").alias("n_items"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        (F.min("seller_id") != F.max("seller_id")).alias("several_sellers"),
    )
    features = {
        "status": F.lower("order_status"),
        "arrival": F.when(delay_days() > 0, "late")
        .when(delay_days() <= 0, "in_time")
        .otherwise("unknown"),
        "undelivered": F.col(DELIVERED).isNull().cast("double"),
        "delay": _clamp(delay_days(), -linear_delay_days, linear_delay_days),
        "log_days_late": F.log1p(_clamp(delay_days(), 0, longest_days)),
        "log_days": F.log1p(_clamp(delivery_days(), 0, longest_days)),
        "log_items": F.log1p("n_items"),
        "log_price": F.log1p(F.abs("price")),
        "log_freight": F.log1p(F.abs("freight")),
        "is_split": F.col("several_sellers").cast("double"),
    }
    orders = market.purchases("order_status", DELIVERED, ESTIMATED).join(
        market.review_scores(), "order_id"
    )
    dataset = orders.join(items, "order_id", "left").select(
        "order_id",
        _is_test(test_from).alias("is_test"),
        (F.col("review_score") < LOW_SCORE_BELOW).alias("is_low"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    dataset = materialize(dataset)

    results = ResultFolder.for_job(spark, output, "low_review_model")
    training = dataset.where("NOT is_test").withColumn(
        "label", F.col("is_low").cast("double")
    )
    LinearModel("binomial", list(features)).fit(
        training, f"{results.path}/model", default=0.5
    )
    scored = predict(dataset, f"{results.path}/model")
    results.store(
        predictions=scored.selectExpr(
            "order_id", "is_test", "is_low", "prediction AS probability"
        )
    )
    results.store(
        evaluation=area_under_roc(
            results["predictions"].where("is_test"), "is_low", "probability"
        )
    )
    return results["predictions"]


def _build_delivery_dataset(
    market: Marketplace, features: dict[str, Column], test_from: date
) -> DataFrame:
    all_items = market.table("order_items")
    order_sellers = all_items.select("order_id", "seller_id").distinct()
    origins = lookup(
        order_sellers, market.sellers("seller_state"), "seller_id", keys_like=all_items
    )
    origins = origins.groupBy("order_id").agg(
        F.min("seller_state").alias("origin"),
        F.max("seller_state").alias("other_origin"),
    )
    orders = market.purchases("customer_id", DELIVERED, ESTIMATED).join(
        origins, "order_id", "left"
    )
    return market.with_customer(orders, "customer_state").select(
        "order_id",
        _is_test(test_from).alias("is_test"),
        F.when(delivery_days() >= 0, delivery_days()).alias("actual_days"),
        *[feature.alias(name) for name, feature in features.items()],
    )


def _evaluate_delivery_model(predictions: DataFrame) -> DataFrame:
    """Return the test set mean absolute error of the model and of a baseline that predicts the training median."""
    training_days = predictions.where("NOT is_test").selectExpr(
        "is_test", "actual_days AS value"
    )
    median = (
        quantiles(training_days, ["is_test"], {"median": 0.5}).select("median").scalar()
    )
    test_predictions = predictions.where("is_test").withColumn("median", median)
    return test_predictions.selectExpr(
        "count(actual_days) AS n_rows",
        "avg(abs(predicted_days - actual_days)) AS model_error_days",
        "avg(abs(median - actual_days)) AS median_error_days",
    )


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = TEST_START_DATE,
    longest_promise_days: float = MAX_PLAUSIBLE_DAYS,
) -> DataFrame:
    """Predict each order's delivery days from features known at purchase: delivery estimate, route and weekday.

    The target is log-transformed, so the model predicts a typical duration rather than a mean skewed by the long tail.
    An estimate above ``longest_promise_days`` is assumed to be a data entry error and treated as missing.
    """
    estimated_days = days_between(F.col(PURCHASED), F.col(ESTIMATED))
    has_estimate = F.coalesce(
        estimated_days.between(0, longest_promise_days), F.lit(False)
    )
    is_same_state = F.expr("origin = customer_state AND other_origin = customer_state")
    features = {
        "log_promised": F.when(has_estimate, F.log1p(estimated_days)),
        "no_promise": (~has_estimate).cast("double"),
        "reach": F.when(is_same_state, "same_state")
        .when(~is_same_state, "other_state")
        .otherwise("unknown"),
        "from_state": F.col("origin"),
        "to_state": F.col("customer_state"),
        "weekday": F.weekday(F.col(PURCHASED).cast("date")).cast("string"),
    }
    dataset = materialize(
        _build_delivery_dataset(Marketplace(spark, data_dir), features, test_from)
    )

    results = ResultFolder.for_job(spark, output, "delivery_model")
    training = dataset.where("NOT is_test AND actual_days IS NOT NULL")
    training = training.withColumn("label", F.log1p("actual_days"))
    LinearModel("gaussian", list(features), penalty=0.01).fit(
        training, f"{results.path}/model", default=0.0
    )
    days = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_days")
    results.store(
        predictions=predict(dataset, f"{results.path}/model").select(
            "order_id", "is_test", "actual_days", days
        )
    )
    results.store(evaluation=_evaluate_delivery_model(results["predictions"]))
    return results["predictions"]
