"""Buyer segmentation and repeat purchase prediction from recency, frequency and monetary value (RFM)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.layouts import PURCHASED
from tidymart.operators.clustering import fit_kmeans, nearest_center
from tidymart.operators.duplicates import total
from tidymart.operators.learning import LinearModel, predict
from tidymart.plans.marketplace import Marketplace
from tidymart.sources.parquet import materialize
from tidymart.sources.tables import ResultFolder

MEASURES = ("n_orders", "recency_days", "spent")


def _paid_purchases(market: Marketplace) -> DataFrame:
    """Return the purchases of known buyers, each with the sum of its positive payments as ``paid``."""
    payments = market.distinct("order_payments").where("payment_value > 0")
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    return market.buyer_purchases().join(payment_totals, "order_id", "left")


def buyer_measures(market: Marketplace) -> DataFrame:
    """Return each buyer's order count, recency and sum of positive payments.

    Recency is the number of days from the buyer's last purchase to the latest purchase by any buyer.
    """
    buyers = _paid_purchases(market).groupBy("customer_unique_id")
    last_day = F.max(F.unix_date(F.col(PURCHASED).cast("date"))).alias("last_day")
    buyers = materialize(
        buyers.agg(
            F.count("*").alias("n_orders"), last_day, total("paid").alias("spent")
        )
    )
    reference_day = F.lit(buyers.agg(F.max("last_day")).first()[0])
    return buyers.withColumn("recency_days", reference_day - F.col("last_day")).select(
        "customer_unique_id", *MEASURES
    )


def segment_buyers(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Return each buyer's RFM metrics and ``segment``, using k-means on the log metrics scaled to unit variance."""
    buyers = buyer_measures(Marketplace(spark, data_dir))
    stddevs = buyers.agg(
        *[
            F.when(F.min(name) < F.max(name), F.stddev_pop(F.log1p(name)))
            for name in MEASURES
        ]
    ).first()
    scaled = {
        f"scaled_{name}": F.log1p(name) / (stddev or 1.0)
        for name, stddev in zip(MEASURES, stddevs, strict=True)
    }
    points = buyers.withColumns(scaled)
    centers = fit_kmeans(points, list(scaled), n_segments)
    return points.select(
        *buyers.columns,
        nearest_center(list(scaled), centers)["cluster_id"].alias("segment"),
    )


def _build_buyer_features(
    purchases: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build per-buyer features from purchases before ``cutoff_date``, and label repeat purchases within the horizon."""
    age_days = F.datediff(F.lit(cutoff_date), F.col(PURCHASED).cast("date"))
    past_age_days = F.when(age_days > 0, age_days)
    buyer_features = purchases.groupBy("customer_unique_id").agg(
        F.count(past_age_days).alias("n_orders"),
        F.bool_or(age_days.between(1 - horizon_days, 0)).alias("buys_again"),
        F.log(F.count(past_age_days)).alias("log_orders"),
        F.log1p(F.count_if(past_age_days <= horizon_days)).alias("log_recent_orders"),
        F.log(F.min(past_age_days)).alias("log_days_since_last"),
        F.log(F.max(past_age_days) + horizon_days).alias("log_days_known"),
        F.log1p(F.avg(F.when(age_days > 0, F.col("paid")))).alias("log_mean_paid"),
    )
    return buyer_features.where("n_orders > 0")


def predict_repeat_buyers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff_date: date = date(2018, 7, 1),
    horizon_days: int = 180,
) -> DataFrame:
    """Predict the ``probability`` that each buyer seen before ``cutoff_date`` buys again within ``horizon_days``.

    The training cutoff is one horizon earlier, so that all training features and labels precede ``cutoff_date``. The
    job writes the ``model``, its ``predictions`` and their ``evaluation`` against the best constant baseline.
    """
    purchases = materialize(
        _paid_purchases(Marketplace(spark, data_dir)).drop("order_id", "customer_id")
    )
    training = _build_buyer_features(
        purchases, cutoff_date - timedelta(horizon_days), horizon_days
    )
    features = [name for name in training.columns if name.startswith("log_")]

    results = ResultFolder.for_job(spark, output, "repeat_buyer_model")
    labelled = materialize(
        training.withColumn("label", F.col("buys_again").cast("double"))
    )
    LinearModel("binomial", features).fit(
        labelled, f"{results.path}/model", default=0.0
    )
    scored = predict(
        _build_buyer_features(purchases, cutoff_date, horizon_days),
        f"{results.path}/model",
    )
    results.store(
        predictions=scored.drop(*features).withColumnRenamed(
            "prediction", "probability"
        )
    )
    metrics = results["predictions"].selectExpr(
        "count(*) AS n_rows",
        "avg(pow(probability - int(buys_again), 2)) AS model_squared_error",
        "var_pop(int(buys_again)) AS constant_squared_error",
    )
    return results.store(evaluation=metrics)["predictions"]
