"""Exact top-k inner product search that scales to any number of vectors and queries.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and a task searches one shard's ball
tree for one block. Shards are searched in waves of increasing size. After each wave, a query's current k-th score
becomes a lower bound for the remaining shards, which prune balls that cannot reach it and return only hits that do.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.llm.arrays import Ragged
from tidymart.llm.ball_tree import NO_SCORE, Search, build_tree
from tidymart.llm.tiles import map_tiles
from tidymart.sources.parquet import materialize, materialize_step

WAVE_GROWTH = 8

_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding ``floor(scale * x)`` for each component of ``embedding``.

    Drops rows with a null id, and vectors that are null, contain a null or non-finite component, or have a norm large
    enough for inner products to overflow 64 bits.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid_embeddings = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    vectors = Ragged.of_lists(tile["vector"]).padded()
    is_query = tile["is_query"].to_numpy()
    search = Search(
        ids[is_query],
        vectors[is_query],
        tile["floor"].fill_null(NO_SCORE).to_numpy()[is_query],
        k,
    )
    if not is_query.all():
        search.run(build_tree(ids[~is_query], vectors[~is_query]))
    hits = np.nonzero(
        (search.scores > NO_SCORE) & (search.scores >= search.floors[:, None])
    )
    return pa.table(
        {
            "query_id": ids[is_query][hits[0]],
            "vec_id": search.ids[hits],
            "score": search.scores[hits],
        }
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return materialize(vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1])))


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int, block_rows: int
) -> DataFrame:
    vectors, queries = _deduplicate_by_id(vectors), _deduplicate_by_id(queries)
    n_shards, n_blocks = (
        max(math.ceil(n), 1)
        for n in (vectors.count() / shard_rows, queries.count() / block_rows)
    )
    vectors = vectors.withColumns(
        {"is_query": F.lit(False), "shard": _partition_id(n_shards)}
    )
    queries = queries.withColumns(
        {"is_query": F.lit(True), "block": _partition_id(n_blocks)}
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )

    top_k, wave = None, range(1)
    while wave:
        if top_k is None:
            wave_queries = queries.withColumn("floor", F.lit(None).cast("long"))
        else:
            lower_bounds = top_k.where(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            wave_queries = queries.join(lower_bounds, "vec_id", "left")
        wave_vectors = vectors.where(F.col("shard").between(wave[0], wave[-1]))
        wave_vectors = wave_vectors.withColumn("block", _explode_range(range(n_blocks)))
        tiles = wave_queries.withColumn("shard", _explode_range(wave)).unionByName(
            wave_vectors, allowMissingColumns=True
        )
        hits = map_tiles(
            tiles, ["shard", "block"], partial(_search_tile, k=k), _HIT_SCHEMA
        )
        hits = hits if top_k is None else hits.unionByName(top_k.drop("rank"))
        top_k = materialize(
            hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
                F.col("rank") <= k
            )
        )
        wave = range(wave.stop, min(wave.stop * WAVE_GROWTH, n_shards))
    return top_k


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    shard_rows: int = 8192,
    block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must come from :func:`quantize`. A query never matches the vector with its own id. Ties go to the
    smaller id. Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the greatest vector. A query with
    fewer than ``k`` candidates returns all of them. The result is empty if either input is empty.
    """
    return materialize_step(
        vectors.sparkSession,
        lambda: _search(vectors, queries, k, shard_rows, block_rows),
    )
