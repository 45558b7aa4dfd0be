"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree has a node for each sufficiently frequent context, and retains those whose next-token distribution diverges
from their parent's. A token is scored in its *state*: the longest retained suffix of the preceding tokens.

The node count grows with the corpus, so nodes are stored in a sharded table (see :mod:`.branches`). Only the *trunk* is
broadcast: the few contexts that are too frequent for one shard. Their next-token counts are stored in a table bucketed
by token. A position's *stem* is its longest context in the trunk, and a *limb* is a (stem, shard) pair. Partitioning
does not affect results.

For scoring, tokens are shuffled to their shard, each shard looks up its distinct tokens in the buckets, and the partial
scores are aggregated by document. All of this shuffle data is packed using :mod:`.parcels`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.arrays import Ragged, mix64, lengths_to_offsets
from tidymart.llm.branches import Branches, find, hash_pairs
from tidymart.llm.contexts import (
    BOUNDARY,
    NO_TOKEN,
    Contexts,
    TokenCounts,
    CountTable,
    Smoothing,
    Trunk,
    count_contexts,
    count_pairs,
    distinct_pairs,
    hash_tokens,
)
from tidymart.llm.corpus import (
    batch_slices,
    count_shards,
    broadcast_if_small,
    split_batches,
    select_texts,
)
from tidymart.llm.lookups import HashIndex
from tidymart.llm.parcels import OVERFLOW_THRESHOLD, BucketCodec
from tidymart.llm.tiles import map_tiles
from tidymart.session import shuffle_partitions, temporary_settings
from tidymart.sources.files import Scratch
from tidymart.sources.parquet import materialize, materialize_step

BATCH_BYTES = 4 << 20

_ArrayPair = tuple[np.ndarray, np.ndarray]
_PACKED_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 18
_BATCHES_PER_MERGE = 32
_TRUNK_NODES_PER_SHARD = 4
# Score the shards in multiple passes, freeing each pass's shuffle files to limit peak disk usage.
_SCORING_PASSES = 2
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_METRIC_TYPES = {
    "n_tokens": np.int64,
    "n_known": np.int64,
    "base_score": np.float64,
    "score": np.float64,
}
_CANDIDATES_CODEC = BucketCodec(
    {"depth": np.int64, "hash": np.int64, "parent": np.int64, "count": np.int64}
)
_COUNTS_CODEC = BucketCodec(
    {"tokens": np.uint64, "nodes": np.int32, "counts": np.int64},
    ["tokens", "nodes", "counts"],
)
_NODE_FIELDS = {
    "parents": np.int64,
    "older": np.uint64,
    "kinds": np.int64,
    "next_tokens": np.uint64,
    "next_counts": np.int64,
}
_BRANCHES_CODEC = BucketCodec(_NODE_FIELDS, list(_NODE_FIELDS))
_SHARD_CODEC = BucketCodec(
    {**_COUNTS_CODEC.fields, **_NODE_FIELDS}, [*_COUNTS_CODEC.small, *_NODE_FIELDS]
)
_PROBABILITIES_CODEC = BucketCodec(
    {
        "tokens": np.uint64,
        "stems": np.int32,
        "overall": np.int64,
        "probabilities": np.float64,
    },
    ["tokens", "stems", "overall"],
)
_POSITIONS_CODEC = BucketCodec({"places": np.uint64}, ["places"])
_EVENTS_CODEC = BucketCodec({"places": np.uint64, "doc_ids": np.int64}, ["places"])
_PARTIAL_SCORES_CODEC = BucketCodec(
    {"doc_ids": np.int64, **_METRIC_TYPES}, ["n_tokens", "n_known"]
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Training parameters for a suffix tree.

    A context is a candidate if it has at most ``max_depth`` tokens and occurs at least ``min_count`` times. It is
    retained if its divergence from its parent, in nats per token, is at least ``min_divergence``, or if a descendant is
    retained. ``discount`` and ``strength`` are passed to :class:`Smoothing`.

    The remaining parameters do not affect results. A shard holds the contexts of about ``bucket_bytes`` of text.
    Contexts that cover well below ``min_share`` of all training positions are never broadcast. A frequent token's
    bucket receives counts from every shard, so with more than ``fan_in`` shards they are merged in two stages.
    """

    max_depth: int = 4
    min_share: float = 1e-5
    min_count: int = 5
    min_divergence: float = 0.02
    discount: float = 0.8
    strength: float = 200.0
    bucket_bytes: int = 8 << 20
    fan_in: int = 10_000


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model with ``n_retained`` nodes. Nodes outside the ``trunk`` are stored by shard in ``branches``.

    ``states`` maps each trunk context to its longest retained suffix, and ``counts`` holds the trunk's materialized
    next-token counts, bucketed by token.
    """

    trunk: Trunk
    smoothing: Smoothing
    states: np.ndarray
    counts: DataFrame
    branches: DataFrame
    max_depth: int
    n_retained: int


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _map_in_chunks(
    func: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Apply ``func`` to each batch in chunks and yield the concatenated arrays per batch.

    Batches are large to fill the packed shuffle rows, while chunks are small enough to fit in the CPU cache.
    """
    for batch in split_batches(batches, BATCH_BYTES):
        chunk_results = map(func, split_batches([batch], _CHUNK_BYTES))
        yield [np.concatenate(arrays) for arrays in zip(*chunk_results, strict=True)]


def _decode_count_table(rows: pa.Table | pa.RecordBatch) -> CountTable:
    return CountTable(TokenCounts(*_COUNTS_CODEC.open(rows)))


def _min_trunk_frequency(settings: SuffixTreeConfig, n_shards: int) -> float:
    return max(1 / (_TRUNK_NODES_PER_SHARD * n_shards), settings.min_share / 2)


def _find_batch_candidates(
    texts: pa.Array, settings: SuffixTreeConfig, n_shards: int
) -> Iterator[pa.Table]:
    """Yield a batch's candidate frequent tokens and trunk contexts. The depth 0 row holds the total position count."""
    tokens = Ragged.concatenate(
        [hash_tokens(texts[rows]) for rows in batch_slices(texts, _CHUNK_BYTES)]
    )
    yield pa.table(
        {"depth": [0], "hash": [0], "parent": [0], "count": [len(tokens.values)]}
    )
    token_threshold = settings.min_share / 4 * len(tokens.values)
    context_threshold = (
        _min_trunk_frequency(settings, n_shards) / 2 * len(tokens.values)
    )
    for depth, (hashes, parents, counts) in enumerate(
        count_contexts(tokens, settings.max_depth, context_threshold), 1
    ):
        frequent = np.flatnonzero(
            counts > (token_threshold if depth == 1 else context_threshold)
        )
        hash_columns = {
            "hash": hashes[frequent].view(np.int64),
            "parent": parents[frequent].view(np.int64),
        }
        yield pa.table(
            {
                "depth": np.full(len(frequent), depth),
                **hash_columns,
                "count": counts[frequent],
            }
        )


def _sum_candidate_counts(candidates: pa.Table) -> pa.Table:
    totals = candidates.group_by(
        ["depth", "hash", "parent"], use_threads=False
    ).aggregate([("count", "sum")])
    return totals.rename_columns({"count_sum": "count"}).select(candidates.column_names)


def _emit_candidates(
    settings: SuffixTreeConfig, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    text_batches = (batch["text"] for batch in split_batches(batches, BATCH_BYTES))
    candidate_tables = (
        pa.concat_tables(_find_batch_candidates(texts, settings, n_shards))
        for texts in text_batches
    )
    while tables := list(islice(candidate_tables, _BATCHES_PER_MERGE)):
        candidates = _sum_candidate_counts(pa.concat_tables(tables))
        yield _CANDIDATES_CODEC.deal(
            candidates["hash"].to_numpy() % n_shards,
            *[column.to_numpy() for column in candidates],
        )


def _merge_candidate_bucket(bucket: pa.Table) -> pa.Table:
    return _sum_candidate_counts(
        pa.table(_CANDIDATES_CODEC.open(bucket), list(_CANDIDATES_CODEC.fields))
    )


def _find_trunk(texts: DataFrame, settings: SuffixTreeConfig, n_shards: int) -> Trunk:
    """Find the contexts frequent enough to skew a shard, and the common tokens to dictionary-encode.

    Batches report only counts above a threshold, so totals may be underestimated. This only affects shard balance.
    """
    candidates = texts.mapInArrow(
        partial(_emit_candidates, settings, n_shards), _CANDIDATES_CODEC.schema
    )
    with Scratch(texts.sparkSession):
        totals = materialize(
            map_tiles(
                candidates,
                ["bucket"],
                _merge_candidate_bucket,
                "depth long, hash long, parent long, count long",
            )
        )
        n_positions = totals.where("depth = 0").agg(F.sum("count")).first()[0] or 1
        frequent = (
            totals.where("depth > 0")
            .where(
                F.col("count") >= _min_trunk_frequency(settings, n_shards) * n_positions
            )
            .toArrow()
        )
        words = totals.where((F.col("depth") == 1) & (F.col("hash") != int(BOUNDARY)))
        common_tokens = (
            words.orderBy(F.desc("count"), "hash")
            .limit(OVERFLOW_THRESHOLD - 2)
            .select("hash")
            .toArrow()["hash"]
            .to_numpy()
        )
    frequent = frequent.sort_by([("depth", "ascending"), ("hash", "ascending")])
    depths, hashes, parents = (
        np.append(0, frequent[name].to_numpy()) for name in ("depth", "hash", "parent")
    )
    unlinked = Contexts(hashes.view(np.uint64), parents, depths)
    contexts = Contexts(
        unlinked.hashes,
        unlinked.nodes_of(parents.view(np.uint64)).astype(np.int32),
        depths,
    )
    counts = np.append(n_positions, frequent["count"].to_numpy())
    stem_counts = counts - np.bincount(
        contexts.parents[1:], counts[1:], len(counts)
    ).astype(np.int64)
    bounds = lengths_to_offsets(stem_counts) / n_positions * n_shards
    return Trunk(
        contexts,
        np.append([NO_TOKEN, BOUNDARY], common_tokens.view(np.uint64)),
        bounds,
        n_shards,
    )


def _partition_training_positions(
    shared: Broadcast, max_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition token positions by shard. N-grams entirely within the trunk are salted with the partition id."""
    trunk = shared.value
    partition_id = TaskContext.get().partitionId()

    def route_chunk(chunk: pa.RecordBatch) -> _ArrayPair:
        positions = trunk.places(hash_tokens(chunk["text"]), max_depth)
        return trunk.route(positions, salt=partition_id)[1], positions

    return starmap(_POSITIONS_CODEC.deal, _map_in_chunks(route_chunk, batches))


def _build_shard(
    shared: Broadcast, settings: SuffixTreeConfig, tile: pa.Table
) -> pa.Table:
    """Build a single row holding a shard's token counts by limb and its branches."""
    trunk = shared.value
    shard = tile["bucket"][0].as_py()
    positions = _POSITIONS_CODEC.open(tile)[0].reshape(-1, settings.max_depth + 1)
    stems = trunk.locate(positions)[0]
    limb_counts = count_pairs(positions[:, 0], stems + shard)
    return _SHARD_CODEC.wrap(
        shard,
        *limb_counts,
        *Branches.grow(trunk.contexts, positions, stems, settings.min_count).arrays,
    )


def _partition_by_token(shared: Broadcast, limb_counts: DataFrame) -> DataFrame:
    """Partition each shard's per-limb counts into buckets by token."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, limbs, counts in map(
            _COUNTS_CODEC.open, _iter_single_rows(batches)
        ):
            yield _COUNTS_CODEC.deal(
                shared.value.buckets(tokens), tokens, limbs, counts
            )

    return limb_counts.select(*_COUNTS_CODEC.fields).mapInArrow(
        assign_buckets, _COUNTS_CODEC.schema
    )


def _merge(bucket: pa.Table) -> pa.Table:
    """Merge a bucket's counts into a single row."""
    return _COUNTS_CODEC.wrap(
        bucket["bucket"][0].as_py(), *_decode_count_table(bucket).entries
    )


def _roll_up(shared: Broadcast, bucket: pa.Table) -> pa.Table:
    """Roll up a bucket's per-limb counts into a single row of next-token counts for every trunk context."""
    trunk, (tokens, limbs, counts) = shared.value, _COUNTS_CODEC.open(bucket)
    table = CountTable(TokenCounts(tokens, trunk.stems_of(limbs), counts)).rolled_up(
        trunk.contexts
    )
    return _COUNTS_CODEC.wrap(bucket["bucket"][0].as_py(), *table.entries)


def _sum_by_node(
    counts: DataFrame, n_nodes: int, compute_metrics: Callable[[CountTable], _ArrayPair]
) -> _ArrayPair:
    """Sum the two per-entry values returned by ``compute_metrics`` across all buckets, grouped by node."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_nodes))
        for table in map(_decode_count_table, _iter_single_rows(batches)):
            sums += [
                np.bincount(table.entries.nodes, values, n_nodes)
                for values in compute_metrics(table)
            ]
        nodes = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            {"node": nodes, "first": sums[0, nodes], "second": sums[1, nodes]}
        )

    partial_sums = counts.mapInArrow(
        sum_partition, "node long, first double, second double"
    )
    nodes, *totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("node").sum("first", "second").toArrow()
    )
    return tuple(np.bincount(nodes, values, n_nodes) for values in totals)


def _total_and_distinct_counts(table: CountTable) -> _ArrayPair:
    return table.entries.counts, np.ones(len(table.entries.counts))


def _log_likelihoods(shared: Broadcast, table: CountTable) -> _ArrayPair:
    """Return the leave-one-out log-likelihood of each node's next tokens under the node and under its parent."""
    (tokens, nodes, counts), smoothing = table.entries, shared.value
    contexts = nodes, smoothing.contexts.parents[nodes]
    return tuple(
        counts * np.log(smoothing.probabilities(table, tokens, context, left_out=1))
        for context in contexts
    )


def _lookup_trunk_probabilities(
    shared: Broadcast,
    smoothing: Broadcast,
    counts: DataFrame,
    limb_counts: DataFrame,
    states: np.ndarray,
    left_out: int,
) -> DataFrame:
    """Look up each limb's tokens, returning their overall count and probability in the stem's state, keyed by shard."""

    def lookup_bucket(tile: pa.Table) -> pa.Table:
        table = _decode_count_table(tile.filter(tile["asks"].is_null()))
        tokens, limbs, _ = _COUNTS_CODEC.open(tile.filter(tile["asks"].is_valid()))
        stems = shared.value.stems_of(limbs)
        pair_tokens, pair_nodes, inverse = distinct_pairs(tokens, states[stems])
        overall_counts = smoothing.value.overall_counts(table, pair_tokens)[inverse]
        probabilities = smoothing.value.probabilities(
            table, pair_tokens, pair_nodes, left_out
        )[inverse]
        return pa.table(
            _PROBABILITIES_CODEC.deal(
                limbs - stems, tokens, stems, overall_counts, probabilities
            )
        )

    requests = _partition_by_token(shared, limb_counts).withColumn("asks", F.lit(True))
    return map_tiles(
        requests.unionByName(counts, allowMissingColumns=True),
        ["bucket"],
        lookup_bucket,
        _PROBABILITIES_CODEC.schema,
    )


def _prune(smoothing: Broadcast, min_divergence: float, tile: pa.Table) -> pa.Table:
    """Prune a shard and return its retained branches, their node count and the ``stems`` they are attached to."""
    contexts, (tokens, stems, _, probabilities) = (
        smoothing.value.contexts,
        _PROBABILITIES_CODEC.open(tile),
    )
    candidates = Branches(contexts, *_BRANCHES_CODEC.open(tile))
    retained = candidates.pruned(
        candidates.divergences(
            smoothing.value, hash_pairs(stems, tokens), probabilities
        )
        >= min_divergence
    )
    parent_stems = pa.array(
        [np.unique(retained.parents[retained.parents < len(contexts)])],
        pa.list_(pa.int64()),
    )
    row = _BRANCHES_CODEC.wrap(tile["bucket"][0].as_py(), *retained.arrays)
    return row.append_column(
        "n_nodes", pa.array([len(retained.parents)])
    ).append_column("stems", parent_stems)


def _fit(texts: DataFrame, settings: SuffixTreeConfig) -> SuffixTree:
    spark = texts.sparkSession
    n_shards = max(
        count_shards(texts, settings.bucket_bytes), shuffle_partitions(spark)
    )
    trunk = _find_trunk(texts, settings, n_shards)
    contexts = trunk.contexts
    trunk_bc = spark.sparkContext.broadcast(trunk)
    positions = texts.mapInArrow(
        partial(_partition_training_positions, trunk_bc, settings.max_depth),
        _POSITIONS_CODEC.schema,
    )
    with Scratch(spark).gathering() as unpruned_scratch:
        unpruned = materialize(
            map_tiles(
                positions,
                ["bucket"],
                partial(_build_shard, trunk_bc, settings),
                _SHARD_CODEC.schema,
            )
        )
    partial_counts = _partition_by_token(trunk_bc, unpruned)
    if n_shards > settings.fan_in:
        salted_counts = partial_counts.withColumn(
            "part", F.spark_partition_id() % math.ceil(n_shards / settings.fan_in)
        )
        partial_counts = map_tiles(
            salted_counts, ["bucket", "part"], _merge, _COUNTS_CODEC.schema
        )
    counts = materialize(
        map_tiles(
            partial_counts,
            ["bucket"],
            partial(_roll_up, trunk_bc),
            _COUNTS_CODEC.schema,
        )
    )

    totals, distinct_counts = _sum_by_node(
        counts, len(contexts), _total_and_distinct_counts
    )
    smoothing = Smoothing(
        contexts, totals, distinct_counts, settings.discount, settings.strength
    )
    smoothing_bc = spark.sparkContext.broadcast(smoothing)
    trunk_probs = _lookup_trunk_probabilities(
        trunk_bc, smoothing_bc, counts, unpruned, np.arange(len(contexts)), left_out=1
    )
    tiles = unpruned.select("bucket", *_NODE_FIELDS).unionByName(
        trunk_probs, allowMissingColumns=True
    )
    schema = f"{_BRANCHES_CODEC.schema}, n_nodes long, stems array<long>"
    pruned = materialize(
        map_tiles(
            tiles,
            ["bucket"],
            partial(_prune, smoothing_bc, settings.min_divergence),
            schema,
        )
    )
    unpruned_scratch.release()

    node_loglik, parent_loglik = _sum_by_node(
        counts, len(contexts), partial(_log_likelihoods, smoothing_bc)
    )
    keep_mask = (totals >= settings.min_count) & (
        node_loglik - parent_loglik >= settings.min_divergence * totals
    )
    keep_mask[pruned.select(F.explode("stems")).distinct().toArrow()[0].to_numpy()] = (
        True
    )
    retained = contexts.with_ancestors(keep_mask)
    branches = pruned.select("bucket", *_NODE_FIELDS)
    n_retained = int(retained.sum()) + (pruned.agg(F.sum("n_nodes")).first()[0] or 0)
    return SuffixTree(
        trunk,
        smoothing,
        contexts.nearest(retained),
        counts,
        branches,
        settings.max_depth,
        n_retained,
    )


def fit_suffix_tree(
    docs: DataFrame, settings: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a suffix tree on every token of every row. Words are split on ASCII whitespace, with A-Z lowercased.

    A context's divergence is the Kullback-Leibler divergence of its smoothed distribution from its parent's. It uses a
    leave-one-out estimate so that noise from small counts is not mistaken for divergence.
    A null text is treated as empty and contributes only its end token. Empty input gives an empty vocabulary.
    """
    with temporary_settings(docs.sparkSession, {}, _SHUFFLE_CLEANUP_CONF):
        return _fit(select_texts(docs).select("text"), settings)


def _count_token_requests(
    shared: Broadcast, max_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count how often each token is routed to each limb. Re-reading the texts is cheaper than storing their tokens."""
    trunk = shared.value

    def route_chunk(chunk: pa.RecordBatch) -> _ArrayPair:
        positions = trunk.places(hash_tokens(chunk["text"]), max_depth)
        stems, shards = trunk.route(positions)
        return positions[:, 0].copy(), stems + shards

    for entries in starmap(count_pairs, _map_in_chunks(route_chunk, batches)):
        shards = entries.nodes - trunk.stems_of(entries.nodes)
        yield _COUNTS_CODEC.deal(
            shards.astype(np.min_scalar_type(trunk.n_shards)), *entries
        )


def _merge_token_requests(tile_tokens: int, shard: pa.Table) -> pa.Table:
    """Merge a shard's per-limb counts into a single row, and add the number of slices needed for its tokens."""
    entries = _decode_count_table(shard).entries
    n_slices = pa.array([math.ceil(entries.counts.sum() / tile_tokens)])
    return _COUNTS_CODEC.wrap(shard["bucket"][0].as_py(), *entries).append_column(
        "n_slices", n_slices
    )


def _emit_scoring_events(
    shared: Broadcast, max_depth: int, turn: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit token positions and their document ids for the shards in scoring pass ``turn``."""

    def route_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        positions = shared.value.places(tokens := hash_tokens(chunk["text"]), max_depth)
        shards = shared.value.route(positions)[1]
        selected = np.flatnonzero(shards % _SCORING_PASSES == turn)
        return (
            shards[selected],
            positions.take(selected, axis=0),
            chunk["doc_id"].to_numpy()[tokens.owners[selected]],
        )

    return starmap(_EVENTS_CODEC.deal, _map_in_chunks(route_chunk, batches))


def _sum_by_document(doc_ids: np.ndarray, *metrics: np.ndarray) -> list[np.ndarray]:
    """Return the distinct document ids and the per-document sum of each metric in ``_METRIC_TYPES``."""
    doc_indices, unique_ids = pd.factorize(doc_ids)
    typed_metrics = zip(metrics, _METRIC_TYPES.values(), strict=True)
    return [
        unique_ids,
        *[
            np.bincount(doc_indices, values).astype(dtype)
            for values, dtype in typed_metrics
        ],
    ]


def _score_shard(
    shared: Broadcast,
    smoothed: Broadcast,
    max_depth: int,
    n_groups: int,
    tile: pa.Table,
) -> pa.Table:
    """Compute a shard's partial document scores, hash-partitioned by document id. Tokens are decoded in chunks."""
    trunk = shared.value
    smoothing = smoothed.value
    partial_scores = []
    if not len(events := tile.select(list(_EVENTS_CODEC.fields)).drop_null()):
        return pa.table({})
    branches, (tokens, stems, overall_counts, trunk_probs) = Branches(
        trunk.contexts, *_BRANCHES_CODEC.open(tile)
    ), _PROBABILITIES_CODEC.open(tile)
    pair_index = HashIndex(hash_pairs(stems, tokens))
    base_scores = np.log10(smoothing.without_context(overall_counts))
    for chunk in (
        events[rows] for rows in batch_slices(events["places"], _PACKED_BYTES)
    ):
        positions, doc_ids = _EVENTS_CODEC.open(chunk)
        positions = positions.reshape(-1, max_depth + 1)
        stems = trunk.locate(positions)[0]
        indices = find(pair_index, hash_pairs(stems, positions[:, 0]))
        scores = np.log10(
            branches.refine(smoothing, positions, stems, trunk_probs[indices])
        )
        partial_scores.append(
            _sum_by_document(
                doc_ids,
                np.ones(len(positions)),
                overall_counts[indices] > 0,
                base_scores[indices],
                scores,
            )
        )
    doc_ids, *sums = map(np.concatenate, zip(*partial_scores, strict=True))
    return pa.table(
        _PARTIAL_SCORES_CODEC.deal(
            mix64(doc_ids.view(np.uint64)) % n_groups, doc_ids, *sums
        )
    )


def _merge_partial_scores(shard: pa.Table) -> pa.Table:
    return pa.table(
        _sum_by_document(*_PARTIAL_SCORES_CODEC.open(shard)), ["doc_id", *_METRIC_TYPES]
    )


def _compute_scores(texts: DataFrame, tree: SuffixTree, tile_tokens: int) -> DataFrame:
    trunk_bc, smoothing_bc = map(
        texts.sparkSession.sparkContext.broadcast, (tree.trunk, tree.smoothing)
    )
    requests = texts.select("text").mapInArrow(
        partial(_count_token_requests, trunk_bc, tree.max_depth), _COUNTS_CODEC.schema
    )
    schema = f"{_COUNTS_CODEC.schema}, n_slices long"
    limb_counts = materialize(
        map_tiles(
            requests, ["bucket"], partial(_merge_token_requests, tile_tokens), schema
        )
    )
    trunk_probs = materialize(
        _lookup_trunk_probabilities(
            trunk_bc, smoothing_bc, tree.counts, limb_counts, tree.states, left_out=0
        )
    )
    slice_counts = broadcast_if_small(limb_counts.select("bucket", "n_slices"))
    model_shards = tree.branches.unionByName(
        trunk_probs, allowMissingColumns=True
    ).join(slice_counts, "bucket")
    model_shards = model_shards.withColumn(
        "slice", F.explode(F.expr("sequence(0, n_slices - 1)"))
    )
    n_groups = math.ceil(
        (slice_counts.agg(F.sum("n_slices")).first()[0] or 1) / _SCORING_PASSES
    )
    score_tile = partial(_score_shard, trunk_bc, smoothing_bc, tree.max_depth, n_groups)

    def run_scoring_pass(turn: int) -> DataFrame:
        events = texts.mapInArrow(
            partial(_emit_scoring_events, trunk_bc, tree.max_depth, turn),
            _EVENTS_CODEC.schema,
        )
        # A retried task may split its batches differently, so all of its tokens for a shard go to the same slice.
        salted_events = events.withColumn("task", F.spark_partition_id()).join(
            slice_counts, "bucket"
        )
        salted_events = salted_events.withColumn(
            "slice", F.col("task") % F.col("n_slices")
        ).drop("task")
        tiles = salted_events.unionByName(
            model_shards.where(F.col("bucket") % _SCORING_PASSES == turn),
            allowMissingColumns=True,
        )
        partial_scores = map_tiles(
            tiles, ["bucket", "slice"], score_tile, _PARTIAL_SCORES_CODEC.schema
        )
        return materialize(
            map_tiles(partial_scores, ["bucket"], _merge_partial_scores, _SCORE_SCHEMA)
        )

    pass_scores = reduce(DataFrame.union, map(run_scoring_pass, range(_SCORING_PASSES)))
    return pass_scores.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in _METRIC_TYPES]
    )


def score_documents(
    docs: DataFrame, tree: SuffixTree, tile_tokens: int = 2_000_000
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens``, and the log10 ``base_score`` and ``score`` per ``doc_id``.

    ``n_known`` counts the tokens seen in training. ``base_score`` uses no context, while ``score`` uses the full tree.
    A shard that receives more than ``tile_tokens`` tokens, e.g. from a very common phrase, is replicated across tasks.

    Texts are never truncated. A null or empty text consists of only its end token. Rows with duplicate ids are summed,
    and rows with a null id are dropped. Empty input gives an empty result.
    """
    texts = select_texts(docs).where("doc_id IS NOT NULL")
    with temporary_settings(docs.sparkSession, {}, _SHUFFLE_CLEANUP_CONF):
        scores = materialize_step(
            docs.sparkSession, lambda: _compute_scores(texts, tree, tile_tokens)
        )
    train_tokens = (
        F.lit(int(tree.smoothing.totals[0])).cast("long").alias("train_tokens")
    )
    return scores.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
