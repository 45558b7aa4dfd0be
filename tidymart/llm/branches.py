"""Suffix tree contexts that extend the trunk, restricted to a single shard.

A branch is rooted at the shortest context of an n-gram that is not in the trunk. All n-grams with that context are
routed to the same shard, so the shard has complete counts for that context and all of its extensions.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidymart.llm.contexts import NO_TOKEN, Contexts, Smoothing, index_tokens
from tidymart.llm.lookups import HashIndex

_NODE_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def hash_pairs(nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each (node, token) pair."""
    return nodes.astype(np.uint64) * _NODE_STRIDE + tokens


def find(index: HashIndex, hashes: np.ndarray) -> np.ndarray:
    """Return the position of each hash in the index, raising ``ValueError`` if any is missing."""
    if ((positions := index.find(hashes)) < 0).any():
        raise ValueError("The documents changed between two readings")
    return positions


@dataclass(frozen=True)
class Branches:
    """Branch nodes, with ids that continue after those of the ``trunk`` and parents ordered before children.

    Each node prepends its ``older`` token to the context of its entry in ``parents``. The next ``tokens`` and their
    ``counts`` are stored as flat arrays, and ``kinds`` holds the number of entries per node.
    """

    trunk: Contexts
    parents: np.ndarray
    older: np.ndarray
    kinds: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def grow(
        cls, trunk: Contexts, ngrams: np.ndarray, stems: np.ndarray, min_count: int
    ) -> "Branches":
        """Build a node for every context that extends one of the ``stems`` and occurs at least ``min_count`` times."""
        nodes = stems.astype(np.int64)
        depths = trunk.depths[stems]
        n_nodes = len(trunk)
        levels = []
        token_indices, vocab = index_tokens(ngrams[:, 0])
        for depth, token_ids in enumerate(ngrams.T):
            rows = np.flatnonzero(depths == depth - 1)
            rows = rows[token_ids[rows] != NO_TOKEN]
            contexts = hash_pairs(nodes[rows], token_ids[rows])
            distinct, occurrences = np.unique(contexts, return_counts=True)
            frequent = distinct[occurrences >= min_count]
            children = HashIndex(frequent).find(contexts)
            example_rows = np.empty(len(frequent), np.intp)
            matched = np.flatnonzero(children >= 0)
            rows, children = rows[matched], children[matched]
            example_rows[children] = rows
            parents = nodes[example_rows]
            edge_tokens = token_ids[example_rows]
            keys, counts = np.unique(
                children << 32 | token_indices[rows], return_counts=True
            )
            levels.append(
                (
                    parents,
                    edge_tokens,
                    np.bincount(keys >> 32),
                    vocab[keys.astype(np.int32)],
                    counts,
                )
            )
            nodes[rows], depths[rows], n_nodes = (
                n_nodes + children,
                depth,
                n_nodes + len(parents),
            )
        return cls(trunk, *map(np.concatenate, zip(*levels, strict=True)))

    @property
    def arrays(self) -> tuple[np.ndarray, ...]:
        """All fields except ``trunk``."""
        return self.parents, self.older, self.kinds, self.tokens, self.counts

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.kinds)), self.kinds)

    @cached_property
    def _totals(self) -> np.ndarray:
        return np.bincount(self._owners, self.counts)

    @cached_property
    def _children(self) -> HashIndex:
        return HashIndex(hash_pairs(self.parents, self.older))

    @cached_property
    def _entries(self) -> HashIndex:
        return HashIndex(self._entry_hashes())

    def _entry_hashes(self) -> np.ndarray:
        return hash_pairs(self._owners + len(self.trunk), self.tokens)

    def divergences(
        self, smoothing: Smoothing, pair_hashes: np.ndarray, trunk_probs: np.ndarray
    ) -> np.ndarray:
        """Return each node's leave-one-out divergence from its parent, in nats per token.

        ``trunk_probs`` holds the trunk's leave-one-out probabilities for the (stem, token) pairs in ``pair_hashes``.
        """
        all_hashes = np.concatenate([self._entry_hashes(), pair_hashes])
        parent_rows = find(
            HashIndex(all_hashes), hash_pairs(self.parents[self._owners], self.tokens)
        )
        totals = self._totals[self._owners] - 1 + smoothing.strength
        direct = np.maximum(self.counts - 1 - smoothing.discount, 0) / totals
        backoff = (
            smoothing.strength
            + smoothing.discount * (self.kinds[self._owners] - (self.counts == 1))
        ) / totals
        probs = np.concatenate([direct, trunk_probs])
        resolved = np.arange(len(all_hashes)) >= len(direct)
        while len(
            rows := np.flatnonzero(resolved[parent_rows] & ~resolved[: len(direct)])
        ):
            probs[rows] += backoff[rows] * probs[parent_rows[rows]]
            resolved[rows] = True
        return (
            np.bincount(
                self._owners,
                self.counts * np.log(probs[: len(direct)] / probs[parent_rows]),
            )
            / self._totals
        )

    def pruned(self, selected: np.ndarray) -> "Branches":
        """Return a copy with only the selected nodes and their ancestors."""
        keep = np.concatenate([np.ones(len(self.trunk), bool), selected])
        mask = keep[len(self.trunk) :]
        while not keep[self.parents[mask]].all():
            keep[self.parents[mask]] = True
        parents = (np.cumsum(keep) - 1)[self.parents[mask]]
        rows = mask[self._owners]
        return Branches(
            self.trunk,
            parents,
            self.older[mask],
            self.kinds[mask],
            self.tokens[rows],
            self.counts[rows],
        )

    def refine(
        self,
        smoothing: Smoothing,
        ngrams: np.ndarray,
        stems: np.ndarray,
        trunk_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each token's probability given its longest matching context, interpolated with ``trunk_probs``."""
        nodes = stems.astype(np.int64)
        depths = self.trunk.depths[stems]
        probs = trunk_probs.copy()
        for depth in range(1, ngrams.shape[1]):
            rows = np.flatnonzero(depths == depth - 1)
            children = self._children.find(
                hash_pairs(nodes[rows], ngrams[:, depth][rows])
            )
            matched = np.flatnonzero(children >= 0)
            rows, children = rows[matched], children[matched]
            nodes[rows], depths[rows] = children + len(self.trunk), depth
            entries = self._entries.find(
                hash_pairs(children + len(self.trunk), ngrams[:, 0][rows])
            )
            discounted = np.maximum(
                self.counts.take(np.maximum(entries, 0)) - smoothing.discount, 0
            ) * (entries >= 0)
            backoff = smoothing.strength + smoothing.discount * self.kinds[children]
            probs[rows] = (discounted + backoff * probs[rows]) / (
                self._totals[children] + smoothing.strength
            )
        return probs
