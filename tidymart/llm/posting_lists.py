"""Partition the posting lists of a MinHash index into tiles for pairwise comparison.

A *token* is a (signature coordinate, value) pair, and its posting list contains the documents with that token. Lists
are split into slices of about ``slice_capacity`` documents, weighted by ``seats``. A tile covers one or two slices.
Tile assignments have the ``TILE_KEYS`` columns, the document's own ``slice``, its current ``component_id``, and
``n_rarer``: the number of its tokens that sort before this one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.operators.joins import lookup
from tidymart.sources.parquet import materialize

TILE_KEYS = ["token", "row_slice", "column_slice"]
OVERSIZED_CONDITION = "n_others > 1"


def find_probes(postings: DataFrame, min_matches: int) -> DataFrame:
    """Find documents with enough shared tokens to be in a candidate pair, given (``doc_id``, ``token``) rows.

    ``tokens`` holds the shared tokens, rarest first. ``prefix`` describes the posting lists of the leading tokens,
    at least one of which any candidate must share.
    """
    list_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("head")
    )
    shared_postings = lookup(
        postings, materialize(list_stats.where("length > 1")), "token", "inner"
    )
    sorted_lists = F.sort_array(F.collect_list(F.struct("length", "token", "head")))
    probes = shared_postings.groupBy("doc_id").agg(
        F.array_distinct(sorted_lists).alias("lists")
    )
    prefix = F.slice("lists", 1, F.size("lists") - min_matches + 1).alias("prefix")
    return probes.where(F.size("lists") >= min_matches).select(
        "doc_id", F.col("lists.token").alias("tokens"), prefix
    )


def _assign_diagonal_tile(assignments: DataFrame) -> DataFrame:
    tile_exprs = "token", "slice", "slice AS row_slice", "slice AS column_slice"
    return assignments.selectExpr("doc_id", "component_id", "0 AS n_rarer", *tile_exprs)


def _slice_id(n_slices: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_slices)


def assign_initial_tiles(probes: DataFrame, slice_capacity: int) -> DataFrame:
    """Assign each document to one slice of its longest prefix list, replicating the list head to connect the slices."""
    longest_lists = probes.select(
        "doc_id", "seats", F.inline(F.slice("prefix", -1, 1))
    ).where("doc_id != head")
    n_slices = F.pow(
        2, F.ceil(F.log2(F.ceil(F.col("length") * F.col("seats") / slice_capacity)))
    ).cast("long")
    assignments = longest_lists.select(
        "token",
        _slice_id(n_slices).alias("slice"),
        F.explode(F.array("doc_id", "head")),
    )
    return _assign_diagonal_tile(
        assignments.distinct().withColumns(
            {"doc_id": F.col("col"), "component_id": F.col("col")}
        )
    )


def prefix_postings(probes: DataFrame) -> DataFrame:
    """Explode each probe into one row per posting list in its prefix."""
    postings = probes.select("*", F.posexplode("prefix").alias("n_rarer", "list")).drop(
        "tokens", "prefix"
    )
    return postings.select("*", "list.length", "list.token").drop("list")


def find_unresolved_lists(postings: DataFrame, slice_capacity: int) -> DataFrame:
    """Find posting lists that span multiple groups.

    ``party`` identifies a group of documents that need not be compared with each other. Each result has the list's
    ``largest`` group and the slice counts for that group (``n_largest``) and the rest (``n_others``). Lists with the
    same members are deduplicated to the one with the rarest token, since it covers all their pairs.
    """
    group_stats = postings.groupBy("length", "token", "party").agg(
        F.sum("seats").alias("seats"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    )
    list_stats = group_stats.groupBy("length", "token").agg(
        F.max(F.struct("seats", "party"))["party"].alias("largest"),
        F.ceil(F.max("seats") / slice_capacity).alias("n_largest"),
        F.ceil((F.sum("seats") - F.max("seats")) / slice_capacity).alias("n_others"),
        F.bit_xor("members").alias("members"),
    )
    rarest_token = F.min(F.struct("length", "token"))["token"].alias("token")
    return materialize(
        list_stats.where("n_others > 0")
        .groupBy("members", "largest", "n_largest", "n_others")
        .agg(rarest_token)
    )


def assign_reshuffled_tiles(members: DataFrame, seed: int) -> DataFrame:
    """Rehash each document with ``seed`` into one slice of its largest unresolved list to generate new pairs."""
    largest_list = F.max(
        F.struct(F.expr("n_largest + n_others AS n_slices"), "token")
    ).alias("list")
    assignments = (
        members.groupBy("doc_id", "component_id")
        .agg(largest_list)
        .select("*", "list.*")
    )
    return _assign_diagonal_tile(
        assignments.withColumn("slice", _slice_id("n_slices", seed))
    )


def assign_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles covering all cross-group pairs in each unresolved list, skipping tiles within its largest group."""
    in_largest = F.col("party").eqNullSafe(F.col("largest"))
    n_paired_slices = F.col("n_others") + F.when(in_largest, 0).otherwise(
        F.col("n_largest")
    )
    slice_pairs = members.withColumns(
        {
            "slice": F.when(
                in_largest, F.col("n_others") + _slice_id("n_largest")
            ).otherwise(_slice_id("n_others")),
            "met": F.explode(F.sequence(F.lit(0), n_paired_slices - 1)),
        }
    )
    tile_exprs = (
        "token",
        "slice",
        "least(slice, met) AS row_slice",
        "greatest(slice, met) AS column_slice",
    )
    return slice_pairs.selectExpr(
        "doc_id", "component_id", "n_rarer", "tokens", *tile_exprs
    )
