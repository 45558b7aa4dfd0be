"""Regression models based on product size: freight cost and imputation of missing weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.operators.joins import lookup
from tidymart.operators.learning import LinearModel, predict
from tidymart.operators.regression import least_squares
from tidymart.plans.marketplace import Marketplace
from tidymart.plans.preparation.categories import CATEGORY
from tidymart.sources.files import resolve_output_folder
from tidymart.sources.tables import load

WEIGHT = "product_weight_g"
DIMENSIONS = ("product_length_cm", "product_height_cm", "product_width_cm")


def fit_freight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of order item freight on price, product weight and product volume."""
    market = Marketplace(spark, data_dir)
    length, height, width = (F.col(name).cast("double") for name in DIMENSIONS)
    sizes = market.products(WEIGHT, *DIMENSIONS).select(
        "product_id",
        (F.col(WEIGHT) / 1000).alias("weight_kg"),
        (length * height * width / 1000).alias("volume_l"),
    )
    items = market.table("order_items").select(
        ROW_NO, "product_id", "price", "freight_value"
    )
    items_with_sizes = lookup(items, sizes, "product_id", "inner")
    return least_squares(
        items_with_sizes, "freight_value", ["price", "weight_kg", "volume_l"]
    )


def impute_product_weight(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each product row's weight from its dimensions and category, and use it to impute missing weights.

    Weight is modelled as a power of each dimension times a per-category density, so the saved ``model`` is linear in
    log space. Each dimension has an indicator feature for missing or non-positive values.
    """
    features = {"category": F.lower(F.trim(CATEGORY))}
    for name in DIMENSIONS:
        features |= {
            f"log_{name}": F.log(name),
            f"no_{name}": F.log(name).isNull().cast("double"),
        }
    dataset = load(spark, data_dir, "products").select(
        ROW_NO, WEIGHT, *[f.alias(name) for name, f in features.items()]
    )

    model_path = f"{resolve_output_folder(spark, output, 'weight_model')}/model"
    training = dataset.where(F.col(WEIGHT) > 0).withColumn("label", F.log(WEIGHT))
    LinearModel("gaussian", list(features)).fit(training, model_path)
    predicted_weight = F.exp("prediction")
    return predict(dataset, model_path).select(
        ROW_NO,
        WEIGHT,
        F.col(WEIGHT).isNull().alias("is_imputed"),
        predicted_weight.alias("predicted_weight_g"),
        F.coalesce(WEIGHT, predicted_weight).alias("filled_weight_g"),
    )
