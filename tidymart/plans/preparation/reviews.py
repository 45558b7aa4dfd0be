"""Rank cleaned reviews by integer score, descending, breaking ties by file order."""

from pyspark.sql import DataFrame, SparkSession

from tidymart.functions.names import ROW_NO
from tidymart.operators.ordering import enumerate_rows, sort_order, top_k, with_position
from tidymart.operators.validation import require_whole_numbers
from tidymart.plans.preparation.rules import cleaned_reviews
from tidymart.sources.tables import load


def _load_validated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = load(spark, data_dir, "order_reviews")
    require_whole_numbers(reviews, "review_score")
    return cleaned_reviews(reviews)


def top_reviews(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` highest-scoring cleaned reviews with their ``position``."""
    return enumerate_rows(
        top_k(_load_validated_reviews(spark, data_dir), "review_score", k)
    )


def sort_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned reviews with their ``position`` in the ranking."""
    reviews = _load_validated_reviews(spark, data_dir).select(
        ROW_NO, "review_id", "review_score"
    )
    return with_position(reviews, sort_order("review_score", ascending=False))
