"""English names for product categories."""

from pyspark.sql import DataFrame, SparkSession

from tidymart.functions.names import ROW_NO
from tidymart.operators.joins import lookup
from tidymart.operators.validation import require_unique
from tidymart.plans.preparation.rules import cleaned_catalogue
from tidymart.sources.tables import load

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"


def with_english_category(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English category, or null if unmatched. Fail on duplicate lookup keys, which would fan out the join."""
    require_unique(translations, [CATEGORY], "Table category_translation")
    return lookup(products, translations.select(CATEGORY, ENGLISH_CATEGORY), CATEGORY)


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned products with their original and English category names."""
    products = cleaned_catalogue(load(spark, data_dir, "products")).select(
        ROW_NO, "product_id", CATEGORY
    )
    return with_english_category(
        products, load(spark, data_dir, "category_translation")
    )
