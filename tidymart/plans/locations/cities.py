"""Entity resolution for spelling variants of city names."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import ROW_NO
from tidymart.functions.text import (
    deletion_hashes,
    name_match_key,
    normalize_place_name,
)
from tidymart.operators.components import connected_components
from tidymart.operators.frames import report_per_table
from tidymart.operators.joins import lookup
from tidymart.operators.missing import require_values
from tidymart.operators.profile import most_frequent
from tidymart.plans.locations.zip_prefixes import with_short_names
from tidymart.sources.parquet import materialize
from tidymart.sources.tables import ResultFolder, load, load_columns

ADDRESS_COLUMNS = {
    "geolocation": [
        ROW_NO,
        "geolocation_zip_code_prefix",
        "geolocation_state",
        "geolocation_city",
    ],
    "shop_customers": [
        ROW_NO,
        "customer_zip_code_prefix",
        "customer_state",
        "customer_city",
    ],
    "sellers": [ROW_NO, "seller_zip_code_prefix", "seller_state", "seller_city"],
}
SPELLING_KEY = ["state", "city"]

# Minimum frequency ratio for a similar name to replace another. A shared zip prefix is strong evidence of a match.
DOMINANCE_IN_PREFIX = 2
DOMINANCE_IN_STATE = 20
MIN_CORRECTION_LENGTH = 5


def load_addresses(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> DataFrame:
    """Return ``table_name``, ``row_no``, ``zip_prefix``, ``state`` and ``city`` for all rows of the given tables."""
    tables = load_columns(
        spark, data_dir, {name: ADDRESS_COLUMNS[name] for name in table_names}
    )
    return report_per_table(
        tables, lambda df: df.toDF(ROW_NO, "zip_prefix", *SPELLING_KEY)
    )


def city_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city spelling in the geolocation table with the size and most frequent city of its group.

    Groups are the connected components of a graph that links spellings sharing a state and zip prefix.
    Each prefix links its spellings to one hub node, which yields the same components without generating all pairs.
    """
    rows = require_values(
        with_short_names(load(spark, data_dir, "geolocation")),
        ["zip_prefix", *SPELLING_KEY],
    )
    counts = materialize(
        rows.groupBy("zip_prefix", *SPELLING_KEY).agg(
            F.count("*").alias("n"), F.min(ROW_NO).alias(ROW_NO)
        )
    )
    spellings = counts.groupBy(*SPELLING_KEY).agg(
        F.sum("n").alias("n_rows"), F.min(ROW_NO).alias("node")
    )

    area_key = ["zip_prefix", "state"]
    nodes = lookup(counts, spellings.drop("n_rows"), SPELLING_KEY, "inner").select(
        *area_key, F.col("node").alias("a")
    )
    hubs = nodes.groupBy(*area_key).agg(F.min("a").alias("b"))
    components = connected_components(
        lookup(nodes, hubs, area_key, "inner", keys_like=counts)
    )

    grouped = spellings.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    grouped = materialize(grouped)
    group_stats = grouped.groupBy("component").agg(
        F.count("*").alias("group_size"),
        most_frequent("city", "n_rows").alias("group_city"),
    )
    return lookup(grouped, group_stats, "component", "inner").drop("node", "component")


def _dominant_neighbours(
    name_counts: DataFrame, area_col: str, min_ratio: int, min_length: int
) -> DataFrame:
    """Match each ``name`` to a ``target`` in its area within one edit and at least ``min_ratio`` times as frequent.

    Deletion hashes serve as blocking keys, and each name is compared only with the most frequent name in each bucket.
    """
    buckets = require_values(name_counts, [area_col]).withColumn(
        "bucket", F.explode(deletion_hashes(F.col("name.key")))
    )
    top_names = buckets.groupBy(area_col, "bucket").agg(
        F.max(F.struct("n_name", "name")).alias("leader")
    )
    key = F.col("name.key")
    top_key = F.col("leader.name.key")
    is_typo = (F.length(top_key) >= min_length) & (F.levenshtein(key, top_key, 1) == 1)
    return (
        lookup(buckets, top_names, [area_col, "bucket"], "inner")
        .where(
            (F.col("leader.n_name") >= min_ratio * F.col("n_name"))
            & ((key == top_key) | is_typo)
        )
        .groupBy(*name_counts.columns)
        .agg(F.max("leader")["name"].alias("target"))
    )


def _find_corrections(counts: DataFrame, min_length: int) -> DataFrame:
    """Return the ``target`` of each ``name`` that is a typo of another name or has a wrong or missing state."""
    n_with_prefix = F.sum(F.when(F.col("zip_prefix").isNotNull(), F.col("n")))
    name_counts = counts.groupBy("name").agg(
        F.sum("n").alias("n_name"), n_with_prefix.alias("n_placed")
    )
    prefix_counts = lookup(
        counts.groupBy("zip_prefix", "name").agg(F.sum("n").alias("n")),
        name_counts,
        "name",
        "inner",
    )
    by_prefix = (
        _dominant_neighbours(
            prefix_counts, "zip_prefix", DOMINANCE_IN_PREFIX, min_length
        )
        .groupBy("name", "target")
        .agg((F.sum("n") / F.max("n_placed")).alias("support"))
        .where("support > 0.5")
    )
    by_state = _dominant_neighbours(
        name_counts.select("*", "name.state"), "state", DOMINANCE_IN_STATE, min_length
    )
    # A zip prefix's top name is treated as a separate town if it has multiple rows, even if it resembles a large city.
    top_names = prefix_counts.groupBy("zip_prefix").agg(
        F.max(F.struct("n", "n_name", "name")).alias("leader")
    )
    towns = (
        top_names.where("zip_prefix IS NOT NULL AND leader.n > 1")
        .select("leader.name")
        .distinct()
    )
    by_state = by_state.join(towns, "name", "left_anti").select(
        "name", "target", F.lit(0.0).alias("support")
    )

    candidates = materialize(
        by_prefix.union(by_state)
        .groupBy("name")
        .agg(F.max_by("target", "support").alias("target"))
    )
    # Drop chained corrections, so that a standard name always maps to itself.
    return lookup(
        candidates,
        candidates.select(F.col("name").alias("target")),
        "target",
        "left_anti",
    )


def standardize_city_names(
    addresses: DataFrame, min_correction_length: int = MIN_CORRECTION_LENGTH
) -> DataFrame:
    """Return ``n_rows`` and ``standard_city`` per ``state`` and ``city``. Also requires a ``zip_prefix`` column.

    Spellings within a state are treated as one name if they differ only in case, accents, spacing, punctuation or a
    suffix after a comma. A rare name is then corrected to a much more frequent one at edit distance 1. The standard is
    the name's most frequent normalized spelling, preferring composed accents. Placeholders such as ``?`` are dropped.
    Names shorter than ``min_correction_length`` are not typo targets, since short names often differ by one letter.
    """
    counts = (
        require_values(addresses, ["city"])
        .groupBy("zip_prefix", *SPELLING_KEY)
        .agg(F.count("*").alias("n"))
    )
    counts = counts.withColumn("tidy", normalize_place_name(F.col("city")))
    counts = materialize(
        counts.withColumn(
            "name", F.struct("state", name_match_key(F.col("tidy")).alias("key"))
        )
    )
    counts = counts.where("name.key != ''")

    sort_key = F.struct(
        F.col("tidy").rlike(r"\p{M}"), -F.col("n"), -F.octet_length("tidy"), "tidy"
    )
    normalized_counts = counts.groupBy("name", "tidy").agg(F.sum("n").alias("n"))
    standard_names = normalized_counts.groupBy("name").agg(
        F.min_by("tidy", sort_key).alias("standard_city")
    )

    spellings = counts.groupBy(*SPELLING_KEY, "name").agg(F.sum("n").alias("n_rows"))
    corrected = lookup(
        spellings, _find_corrections(counts, min_correction_length), "name"
    )
    corrected = corrected.withColumn("name", F.coalesce("target", "name"))
    return lookup(corrected, standard_names, "name", "inner", keys_like=counts).select(
        *SPELLING_KEY, "n_rows", "standard_city"
    )


def resolve_city_names(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_correction_length: int = MIN_CORRECTION_LENGTH,
) -> DataFrame:
    """Add ``standard_city`` to every geolocation, customer and seller address, using a mapping built from all three.

    The mapping is written to ``spellings`` for review and for reuse on later batches. Typos are only
    corrected to names of at least ``min_correction_length`` letters.
    """
    addresses = load_addresses(spark, data_dir, ADDRESS_COLUMNS)
    spellings = standardize_city_names(addresses, min_correction_length)
    results = ResultFolder.for_job(spark, output, "city_names").store(
        spellings=spellings
    )
    return lookup(
        addresses, results["spellings"].drop("n_rows"), SPELLING_KEY, nulls_match=True
    )
