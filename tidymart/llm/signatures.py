"""Executor-side MinHash routines: shingle sets, signatures, and pairwise overlaps within a tile."""

import math

import numpy as np
import pyarrow as pa

from tidymart.llm.arrays import Ragged, mix64
from tidymart.llm.words import shingles, split_words

COORDINATE_BITS = 10

_CELLS_PER_PRODUCT = 1 << 22


def shingle_sets(texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> Ragged:
    """Return the distinct word shingles of each text."""
    return shingles(
        split_words(Ragged.of_bytes(texts)).hashes(), shingle_size
    ).distinct()


def compute_signatures(sets: Ragged, n_coordinates: int) -> np.ndarray:
    """Compute one MinHash signature per set.

    Element ``c`` holds the set's minimum under permutation ``c``, with ``c`` packed into the low bits.
    """
    multipliers = mix64(np.arange(1, n_coordinates + 1, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.column_stack(
        [
            sets.reduce(np.minimum, sets.values * multiplier)
            for multiplier in multipliers
        ]
    )
    return (min_hashes << np.uint64(COORDINATE_BITS)).view(np.int64) | np.arange(
        n_coordinates
    )


def min_required_matches(
    n_coordinates: int, similarity: float, miss_rate: float
) -> int:
    """Return the highest match threshold with a false negative rate of at most ``miss_rate`` at this similarity."""
    cumulative_prob = 0.0
    for n in range(n_coordinates):
        cumulative_prob += (
            math.comb(n_coordinates, n)
            * similarity**n
            * (1 - similarity) ** (n_coordinates - n)
        )
        if cumulative_prob > miss_rate:
            return n
    return n_coordinates


def count_overlaps(sets: Ragged) -> np.ndarray:
    """Return the intersection size for each pair of different rows.

    Computed as blockwise products of indicator matrices over the values that occur more than once.
    """
    _, value_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_repeated = counts[value_ids] > 1
    rows = sets.owners[is_repeated]
    columns = (np.cumsum(counts > 1) - 1)[value_ids[is_repeated]]
    n_columns = np.count_nonzero(counts > 1)
    block_width = max(_CELLS_PER_PRODUCT // max(len(sets), 1), 1)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        block = np.zeros((len(sets), min(block_width, n_columns - start)), np.float32)
        block[rows[in_block], columns[in_block] - start] = 1
        overlaps += (block @ block.T).astype(np.int64)
    return overlaps
