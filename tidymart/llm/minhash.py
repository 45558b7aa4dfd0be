"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

Each document is indexed by its *tokens*, the (coordinate, value) pairs of its signature. Similar documents collide on
most tokens, so when tokens are sorted by ascending frequency they must also collide within a short *prefix*. Only the
posting lists of prefix tokens are merged; longer lists are skipped, and their collisions are counted from the
signatures (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008). Pairs
with enough collisions are verified against their full shingle sets.

A posting list may contain a third of the corpus, so lists are merged in tiles of bounded size. Each document is first
assigned to a single tile, and this repeats as long as it keeps merging large components. Any documents in a list that
remain disconnected are then compared. Pairs already in the same component are skipped, so the cost of a duplicate group
is linear in its size and no edge between components is missed. Pages built from one template collide without reaching
the similarity threshold; in lists with many of them, pairs are pruned up front using exclusive shingle counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm import posting_lists as lists
from tidymart.llm.arrays import Ragged, mix64, concat_ranges
from tidymart.llm.components import (
    EDGE_SCHEMA,
    smallest_linked,
    to_star_edges,
    with_component_id,
)
from tidymart.llm.corpus import broadcast_if_small, split_batches, select_texts
from tidymart.llm.own_shingles import count_exclusive_shingles
from tidymart.llm.signatures import (
    COORDINATE_BITS,
    min_required_matches,
    count_overlaps,
    shingle_sets,
    compute_signatures,
)
from tidymart.llm.tiles import map_tiles
from tidymart.operators.frames import union_all
from tidymart.operators.joins import lookup
from tidymart.sources.parquet import materialize, materialize_step

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_SHINGLES_PER_SLOT = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. The false negative rate is at most ``miss_rate`` at that threshold, and much lower above it.
    A posting list slice holds about ``slice_seats`` documents, with long documents counting as several.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_coordinates: int = 80
    miss_rate: float = 1e-6
    slice_seats: int = 256

    def __post_init__(self) -> None:
        if self.n_coordinates > 2**COORDINATE_BITS or not self.min_matches:
            raise ValueError(
                f"{self.n_coordinates} coordinates cannot meet this similarity and miss rate"
            )

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of signature collisions for a candidate pair."""
        return min_required_matches(
            self.n_coordinates, self.min_percent / 100, self.miss_rate
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, 128-bit digest and MinHash signature of each document's shingle set."""
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], self.shingle_words)
            digests = [
                sets.reduce(np.add, values).view(np.int64)
                for values in (sets.values, mix64(sets.values))
            ]
            tokens = Ragged.of_matrix(
                compute_signatures(sets, self.n_coordinates)
            ).to_lists()
            column_names = ["doc_id", "n_shingles", *_DIGEST_COLUMNS, "tokens"]
            yield pa.record_batch(
                [batch["doc_id"], sets.lengths, *digests, tokens], column_names
            )

    def candidate_pairs(self, tile: pa.Table) -> np.ndarray:
        """Return a 2 x N array of row indices for pairs that have enough collisions and belong to no other tile."""
        component_ids = tile["component_id"].to_numpy()
        pair_mask = component_ids[:, None] < component_ids
        if tile["row_slice"][0] != tile["column_slice"][0]:
            slices = tile["slice"].to_numpy()
            pair_mask &= slices[:, None] != slices
        tokens = Ragged.of_lists(tile["tokens"])
        n_rarer = tile["n_rarer"].to_numpy()
        if pair_mask.any() and n_rarer.any():
            is_rarer = np.zeros(len(tokens.values), bool)
            is_rarer[concat_ranges(tokens.offsets[:-1], n_rarer)] = True
            pair_mask &= count_overlaps(tokens.where(is_rarer)) == 0
        if pair_mask.any():
            pair_mask &= count_overlaps(tokens) >= self.min_matches
        return np.array(np.nonzero(pair_mask))

    def candidates(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that appear in a candidate pair."""
        return tile.take(np.unique(self.candidate_pairs(tile)))

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact Jaccard similarity and return star edges connecting the matches."""
        rows, (left, right) = np.unique(self.candidate_pairs(tile), return_inverse=True)
        sets = shingle_sets(tile["text"].take(rows), self.shingle_words)
        doc_ids = tile["doc_id"].to_numpy()[rows]
        overlap = count_overlaps(sets)[left, right]
        is_match = 100 * overlap >= self.min_percent * np.maximum(
            sets.lengths[left] + sets.lengths[right] - overlap, 1
        )
        return to_star_edges(doc_ids[left[is_match]], doc_ids[right[is_match]])


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as an earlier one, with the earliest id as ``first``."""
    id_bounds = sketches.groupBy(_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = materialize(id_bounds.where("first < last").drop("last"))
    return lookup(
        sketches.select("doc_id", *_DIGEST_COLUMNS),
        duplicates,
        _DIGEST_COLUMNS,
        "inner",
    ).where("first < doc_id")


def _prune_postings(
    postings: DataFrame, contents: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Prune oversized posting lists by dropping documents with too many exclusive shingles to match any other.

    At similarity threshold t, at most (1 - t) / (1 + t) of the shingles in the smaller of two matching sets are
    exclusive to it. Documents above that bound cannot match each other, so those not yet linked share a null ``party``.
    """
    doc_ids = broadcast_if_small(materialize(postings.select("doc_id").distinct()))
    counts = materialize(
        count_exclusive_shingles(
            contents.join(doc_ids, "doc_id", "left_semi"), method.shingle_words
        )
    )
    tolerance = (100 - method.min_percent) * F.col("n_shingles")
    is_prunable = ((100 + method.min_percent) * F.col("n_own") > tolerance) & (
        F.col("component_id") == F.col("doc_id")
    )
    candidates = postings.join(broadcast_if_small(counts), "doc_id").where(
        100 * F.col("n_own") <= tolerance
    )
    return candidates.withColumn("party", F.when(~is_prunable, F.col("party"))).drop(
        "n_own"
    )


def _find_near_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return edges connecting all near duplicates among documents with distinct shingle sets."""
    index = sketches.select("doc_id", F.explode("tokens").alias("token"))
    probes = materialize_step(
        texts.sparkSession, lambda: lists.find_probes(index, method.min_matches)
    )
    probe_ids = broadcast_if_small(probes.select("doc_id"))
    contents = materialize(
        texts.join(probe_ids, "doc_id", "left_semi")
        .distinct()
        .join(probes.drop("prefix"), "doc_id")
    )
    sizes = (
        sketches.join(probe_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )
    sizes = materialize(
        sizes.withColumn("seats", F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT))
    )
    probes = probes.join(broadcast_if_small(sizes), "doc_id")

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        tiles_with_text = lookup(
            materialize(tiles.drop("tokens")), contents, "doc_id", "inner"
        )
        return map_tiles(tiles_with_text, lists.TILE_KEYS, method.confirm, EDGE_SCHEMA)

    edges = verify_candidates(lists.assign_initial_tiles(probes, method.slice_seats))
    postings = lists.prefix_postings(probes)
    to_compare, backlog = [], math.inf
    while True:
        components = smallest_linked(materialize(edges))
        labeled_postings = with_component_id(postings, "doc_id", components).withColumn(
            "party", F.col("component_id")
        )
        unresolved = lists.find_unresolved_lists(labeled_postings, method.slice_seats)
        members = materialize(
            lookup(labeled_postings, unresolved, "token", "inner", keys_like=index)
        )
        to_compare.append(members.where(f"NOT {lists.OVERSIZED_CONDITION}"))
        oversized = members.where(lists.OVERSIZED_CONDITION)
        prev_backlog = backlog
        backlog = (
            unresolved.where(lists.OVERSIZED_CONDITION)
            .agg(F.sum("n_others"))
            .first()[0]
        )
        if not backlog or backlog > prev_backlog / 2:
            break
        edges = components.union(
            verify_candidates(
                lists.assign_reshuffled_tiles(oversized, seed=len(to_compare))
            )
        )
        postings = oversized.select(postings.columns)

    if backlog:
        pruned = _prune_postings(
            oversized.select(labeled_postings.columns), contents, method
        )
        unresolved = lists.find_unresolved_lists(pruned, method.slice_seats)
        to_compare.append(lookup(pruned, unresolved, "token", "inner", keys_like=index))
    tiles = lists.assign_all_pairs_tiles(
        union_all(to_compare).join(probes.select("doc_id", "tokens"), "doc_id")
    )
    return components.union(
        verify_candidates(
            map_tiles(tiles, lists.TILE_KEYS, method.candidates, tiles.schema)
        )
    )


def _find_duplicate_groups(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    schema = (
        "doc_id long, n_shingles long, digest_1 long, digest_2 long, tokens array<long>"
    )
    sketches = materialize(texts.mapInArrow(method.sketch, schema))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = materialize(_find_identical_sets(valid_sketches))
    deduped = valid_sketches.join(
        broadcast_if_small(duplicates), ["doc_id", *_DIGEST_COLUMNS], "left_anti"
    )
    edges = materialize(
        _find_near_duplicate_edges(texts, deduped, method).union(
            duplicates.select("doc_id", "first")
        )
    )
    components = with_component_id(
        sketches.select("doc_id", "n_shingles"), "doc_id", smallest_linked(edges)
    )
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document. Text is split on
    ASCII whitespace, and only A to Z are lowercased. Texts are never truncated, and a text with fewer words than the
    shingle size forms a single shingle.

    Null, empty and blank texts have no shingles and never match. Rows with a null id never match either, and are kept
    with a null component. Rows with the same id are all returned and are treated as one document that can match on any
    of their texts. Empty input produces empty output.
    """
    return materialize_step(
        docs.sparkSession, lambda: _find_duplicate_groups(select_texts(docs), method)
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one document per group found by :func:`find_near_duplicate_groups`, preserving all columns."""
    duplicate_ids = broadcast_if_small(
        find_near_duplicate_groups(docs, method).where("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
