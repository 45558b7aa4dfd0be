"""Vectorized hash lookup and factorization for batches of unsigned 64-bit values."""

import numpy as np

from tidymart.llm.arrays import mix64, run_starts

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Over-allocate slots up to this table size to reduce hash collisions.
_SPARSE_SLOT_BITS = 18
# Sized so that a batch and its intermediate arrays fit in the CPU cache.
_BATCH_SIZE = 1 << 15


class HashIndex:
    """A hash table that maps distinct ``keys`` to their indices.

    Each slot stores one key. The few keys that hash to an occupied slot go into a nested overflow index.
    """

    def __init__(self, keys: np.ndarray):
        self._bits = max(
            len(keys).bit_length() + 1,
            min(len(keys).bit_length() + 4, _SPARSE_SLOT_BITS),
        )
        # Indices are one-based so that 0 can mark an empty slot. A negated index marks a slot with collisions.
        slots = self._slots(keys)
        indices = np.arange(1, len(keys) + 1, dtype=np.int32)
        self._holders = np.zeros(1 << self._bits, np.int32)
        self._holders[slots[::-1]] = indices[::-1]
        displaced = np.flatnonzero(self._holders.take(slots) != indices)
        self._holders[slots[displaced]] = -self._holders[slots[displaced]]
        self._keys = np.append(np.uint64(0), keys)
        self._displaced = np.append(0, indices[displaced])
        self._rest = HashIndex(mix64(keys[displaced])) if len(displaced) else None

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)).view(np.int64)

    def _counted(self, values: np.ndarray) -> np.ndarray:
        entries = self._holders.take(self._slots(values))
        indices = np.abs(entries).astype(np.intp)
        is_match = self._keys.take(indices) == values
        indices *= is_match
        if len(collisions := np.flatnonzero((entries < 0) & ~is_match)):
            indices[collisions] = self._displaced.take(
                self._rest._counted(mix64(values[collisions]))
            )
        return indices

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each value in the keys, or -1 if it is missing."""
        indices = np.empty(len(values), np.intp)
        for start in range(0, len(values), _BATCH_SIZE):
            batch_slice = slice(start, start + _BATCH_SIZE)
            np.subtract(self._counted(values[batch_slice]), 1, out=indices[batch_slice])
        return indices


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(codes, uniques)``, where ``codes`` holds each value's index in the sorted ``uniques``."""
    sorted_values = np.sort(values)
    uniques = sorted_values[run_starts(sorted_values)]
    return HashIndex(uniques).find(values), uniques
