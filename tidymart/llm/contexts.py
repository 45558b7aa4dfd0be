"""Contexts of a probabilistic suffix tree, and task-local operations on their next-token counts.

A text is tokenized as its words followed by ``BOUNDARY``, which is also the context of its first word. A context is
the sequence of tokens preceding a position, and its parent drops the oldest token. Node 0 is the empty context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tidymart.llm.arrays import Ragged, mix64, run_starts
from tidymart.llm.lookups import HashIndex, factorize
from tidymart.llm.parcels import OVERFLOW_THRESHOLD
from tidymart.llm.words import extend, split_words

NO_TOKEN = np.uint64(0)
BOUNDARY = np.uint64(1)


def hash_tokens(texts: pa.Array) -> Ragged:
    """Return the word hashes of each text, followed by ``BOUNDARY``."""
    return split_words(Ragged.of_bytes(texts)).hashes().ended_with(BOUNDARY)


def count_contexts(
    tokens: Ragged, max_depth: int, cutoff: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct context hashes, their parent hashes and their counts for each depth, starting at 1.

    A context that occurs at most ``cutoff`` times is not extended, since its extensions cannot be more frequent.
    """
    previous = np.roll(tokens.values, 1)
    starts = np.arange(len(previous))
    hashes = previous
    parents = np.uint64(0)
    for depth in range(1, max_depth + 1):
        inverse, distinct = factorize(hashes)
        counts = np.bincount(inverse)
        parent_hashes = np.empty_like(distinct)
        parent_hashes[inverse] = parents
        yield distinct, parent_hashes, counts
        if depth < max_depth:
            rows = np.flatnonzero((counts > cutoff)[inverse])
            rows = rows[previous[starts[rows]] != BOUNDARY]
            starts, parents = starts[rows] - 1, hashes[rows]
            hashes = extend(parents, previous[starts])


@dataclass(frozen=True)
class Contexts:
    """Suffix tree nodes, with parents ordered before children. A single-token context uses that token's hash."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.hashes)

    def __len__(self) -> int:
        return len(self.hashes)

    def nodes_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the node for each hash, or 0 if it is not found."""
        return np.maximum(self._index.find(hashes), 0)

    def nearest(self, selected: np.ndarray) -> np.ndarray:
        """Map each node to itself if selected, otherwise to its nearest selected ancestor, or 0 if there is none."""
        ancestors = np.where(selected, np.arange(len(self)), 0)
        for depth in range(1, self.depths.max() + 1):
            unselected = np.flatnonzero((self.depths == depth) & ~selected)
            ancestors[unselected] = ancestors[self.parents[unselected]]
        return ancestors

    def with_ancestors(self, selected: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and their ancestors."""
        selected = selected | (self.depths == 0)
        for depth in range(self.depths.max(), 1, -1):
            selected[self.parents[selected & (self.depths == depth)]] = True
        return selected


@dataclass(frozen=True)
class Trunk:
    """The ``contexts`` that are too frequent for a single shard, and the routing of n-grams to shards.

    An n-gram's *stem* is its longest context in the trunk. Each stem is assigned the shard range between two
    consecutive ``bounds``, sized by its n-gram count. A *limb* is the part of a stem assigned to one shard. Stem and
    shard ids increase together, so their sum is a unique limb id.

    A token's id is its index in ``common``, which compresses much better than a hash. Other tokens use their hash.
    """

    contexts: Contexts
    common: np.ndarray
    bounds: np.ndarray
    n_shards: int

    @cached_property
    def _names(self) -> HashIndex:
        return HashIndex(self.common)

    @cached_property
    def _nodes_by_name(self) -> HashIndex:
        return HashIndex(self._named(self.contexts.hashes))

    def _named(self, hashes: np.ndarray) -> np.ndarray:
        positions = self._names.find(hashes)
        uncommon = np.flatnonzero(positions < 0)
        token_ids = positions.view(np.uint64)
        token_ids[uncommon] = hashes[uncommon]
        return token_ids

    def places(self, tokens: Ragged, max_depth: int) -> np.ndarray:
        """Build an n-gram per token: its id, then the preceding ids, most recent first, padded with ``NO_TOKEN``."""
        token_ids = np.concatenate(
            [np.full(max_depth + 1, BOUNDARY), self._named(tokens.values)]
        )
        ngrams = sliding_window_view(token_ids, max_depth + 1)[1:, ::-1].copy()
        for position in range(max_depth - 1):
            ngrams[
                tokens.offsets[:-1][tokens.lengths > position] + position,
                position + 2 :,
            ] = NO_TOKEN
        return ngrams

    def locate(
        self, ngrams: np.ndarray, salt: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's stem and shard key.

        The key is the id of the token preceding the stem or, if there is none, the target token's id plus ``salt``.
        """
        if ngrams.shape[1] == 1:
            return np.zeros(len(ngrams), np.intp), ngrams[:, 0] + np.uint64(salt)
        shard_keys = ngrams[:, 1].copy()
        stems = np.maximum(self._nodes_by_name.find(shard_keys), 0)
        rows = np.flatnonzero(stems > 0)
        for depth in range(2, ngrams.shape[1]):
            shard_keys[rows] = ngrams[:, 0][rows] + np.uint64(salt)
            rows = rows[ngrams[:, depth][rows] != NO_TOKEN]
            shard_keys[rows] = ids = ngrams[:, depth][rows]
            hashes = np.where(
                ids < len(self.common),
                self.common.take(ids.view(np.int64), mode="clip"),
                ids,
            )
            children = self.contexts.nodes_of(
                extend(self.contexts.hashes[stems[rows]], hashes)
            )
            rows = rows[children > 0]
            stems[rows] = children[children > 0]
        shard_keys[rows] = ngrams[:, 0][rows] + np.uint64(salt)
        return stems, shard_keys

    def _shards_at(self, positions: np.ndarray) -> np.ndarray:
        return np.minimum(positions, self.n_shards - 1).astype(
            np.min_scalar_type(self.n_shards)
        )

    def route(self, ngrams: np.ndarray, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's stem and shard. N-grams that share a context outside the trunk are co-located."""
        stems, shard_keys = self.locate(ngrams, salt)
        fractions = (mix64(shard_keys) >> np.uint64(40)).view(np.int64) / (1 << 24)
        return stems, self._shards_at(
            self.bounds[stems] + fractions * np.diff(self.bounds)[stems]
        )

    def stems_of(self, limb_ids: np.ndarray) -> np.ndarray:
        """Return the stem for each limb id."""
        first_limb_ids = np.arange(len(self.contexts)) + self._shards_at(
            self.bounds[:-1]
        )
        return np.searchsorted(first_limb_ids, limb_ids, side="right") - 1

    def buckets(self, tokens: np.ndarray) -> np.ndarray:
        """Return the hash bucket that stores each token's counts for the trunk contexts."""
        return (mix64(tokens) % np.uint64(self.n_shards)).astype(
            np.min_scalar_type(self.n_shards)
        )


class TokenCounts(NamedTuple):
    """The number of times each token follows each node's context."""

    tokens: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray


def index_tokens(token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index in a sorted vocabulary, and the vocabulary. Small token ids are their own index."""
    indices = token_ids.astype(np.int64)
    uncommon = np.flatnonzero(token_ids >= OVERFLOW_THRESHOLD)
    positions, hashes = factorize(indices[uncommon].view(np.uint64))
    indices[uncommon] = positions + OVERFLOW_THRESHOLD
    return indices, np.concatenate(
        [np.arange(OVERFLOW_THRESHOLD, dtype=np.uint64), hashes]
    )


def count_pairs(tokens: np.ndarray, nodes: np.ndarray) -> TokenCounts:
    """Count the occurrences of each (token, node) pair, sorted by token and then node."""
    token_indices, vocabulary = index_tokens(tokens)
    keys, counts = np.unique(token_indices << 32 | nodes, return_counts=True)
    return TokenCounts(vocabulary[keys >> 32], keys.astype(np.int32), counts)


def distinct_pairs(
    tokens: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate and sort (token, node) pairs, returning their tokens, their nodes and the inverse indices."""
    token_indices, vocabulary = index_tokens(tokens)
    inverse, keys = factorize((token_indices << 32 | nodes).view(np.uint64))
    return vocabulary[keys.view(np.int64) >> 32], keys.astype(np.int32), inverse


class CountTable:
    """Counts keyed and sorted by (token, node). Counts for duplicate keys are summed."""

    def __init__(self, entries: TokenCounts):
        tokens, nodes, inverse = distinct_pairs(entries.tokens, entries.nodes)
        self.entries = TokenCounts(
            tokens,
            nodes,
            np.bincount(inverse, entries.counts, len(tokens)).astype(np.int64),
        )

    @cached_property
    def _vocabulary(self) -> np.ndarray:
        return self.entries.tokens[run_starts(self.entries.tokens)]

    @cached_property
    def _keys(self) -> np.ndarray:
        return self._keys_of(self.entries.tokens, self.entries.nodes)

    def _keys_of(self, tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._vocabulary, tokens) << 32 | nodes

    def rolled_up(self, contexts: Contexts) -> "CountTable":
        """Roll up counts from the longest matching contexts to all of their ancestors."""
        levels = [self.entries]
        while (has_parent := levels[-1].nodes > 0).any():
            tokens, nodes, counts = (values[has_parent] for values in levels[-1])
            levels.append(
                CountTable(TokenCounts(tokens, contexts.parents[nodes], counts)).entries
            )
        return CountTable(TokenCounts(*map(np.concatenate, zip(*levels, strict=True))))

    def get(self, tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the count for each (token, node) pair, or 0 if it is not found."""
        if not len(self._keys):
            return np.zeros(len(tokens), np.int64)
        positions = np.searchsorted(self._keys, self._keys_of(tokens, nodes))
        candidates = TokenCounts(
            *(values.take(positions, mode="clip") for values in self.entries)
        )
        return np.where(
            (candidates.tokens == tokens) & (candidates.nodes == nodes),
            candidates.counts,
            0,
        )


@dataclass(frozen=True)
class Smoothing:
    """Smoothed next-token probabilities. ``totals`` and ``kinds`` are each node's total and distinct next-token counts.

    The empty context uses additive smoothing of 0.5, with one extra slot for unknown tokens. Every other context
    subtracts ``discount`` from each count, adds a pseudocount of ``strength``, and distributes that backoff mass
    according to its parent's distribution.
    """

    contexts: Contexts
    totals: np.ndarray
    kinds: np.ndarray
    discount: float
    strength: float

    def overall_counts(self, table: CountTable, tokens: np.ndarray) -> np.ndarray:
        """Return each token's unigram count in the training data."""
        return table.get(tokens, np.zeros(len(tokens), np.intp))

    def without_context(
        self, unigram_counts: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return the smoothed unigram (empty context) probabilities for the given counts."""
        return (unigram_counts - left_out + 0.5) / (
            self.totals[0] - left_out + 0.5 * (self.kinds[0] + 1)
        )

    def probabilities(
        self,
        table: CountTable,
        tokens: np.ndarray,
        nodes: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return P(token | node) for each pair, excluding ``left_out`` of the pair's occurrences from the counts."""
        probs = np.zeros(len(tokens))
        mass = np.ones(len(tokens))
        rows = np.flatnonzero(nodes)
        nodes = nodes[rows]
        while len(rows):
            counts = table.get(tokens[rows], nodes) - left_out
            n_distinct = self.kinds[nodes] - left_out * (counts == 0)
            mass[rows] /= self.totals[nodes] - left_out + self.strength
            probs[rows] += mass[rows] * np.maximum(counts - self.discount, 0)
            mass[rows] *= self.strength + self.discount * n_distinct
            nodes = self.contexts.parents[nodes]
            rows, nodes = rows[nodes > 0], nodes[nodes > 0]
        return probs + mass * self.without_context(
            self.overall_counts(table, tokens), left_out
        )
