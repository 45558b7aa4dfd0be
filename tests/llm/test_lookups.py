"""Test vectorized lookups and counts against dictionary-based reference results."""

from collections import Counter

import numpy as np
import pytest

from tidymart.llm.contexts import count_pairs
from tidymart.llm.lookups import HashIndex, factorize
from tidymart.llm.parcels import OVERFLOW_THRESHOLD

BOUNDARY_VALUES = np.array(
    [
        0,
        1,
        OVERFLOW_THRESHOLD - 1,
        OVERFLOW_THRESHOLD,
        OVERFLOW_THRESHOLD + 1,
        2**63 - 1,
        2**63,
        2**64 - 1,
    ],
    np.uint64,
)


def mixed_values(rng, n_per_range):
    small = rng.integers(0, 2**17, n_per_range, np.uint64)
    return np.concatenate(
        [
            BOUNDARY_VALUES,
            small,
            small << np.uint64(47),
            rng.integers(0, 2**64, n_per_range, np.uint64),
        ]
    )


@pytest.mark.parametrize("n_keys", [0, 1, 50, 60_000, None])
def test_hash_index_finds_only_indexed_keys(n_keys):
    rng = np.random.default_rng(0)
    values = mixed_values(rng, 40_000)
    keys = rng.permutation(np.unique(values))[:n_keys]
    positions = {key: position for position, key in enumerate(keys.tolist())}
    assert HashIndex(keys).find(values).tolist() == [
        positions.get(value, -1) for value in values.tolist()
    ]


@pytest.mark.parametrize("n_values", [0, 1, 100_000])
def test_factorize_and_count_pairs_return_sorted_results(n_values):
    rng = np.random.default_rng(1)
    tokens = rng.choice(mixed_values(rng, 1000), n_values)
    nodes = rng.integers(0, 5, n_values)
    codes, uniques = factorize(tokens)
    assert uniques.tolist() == sorted(set(tokens.tolist()))
    assert uniques[codes].tolist() == tokens.tolist()

    expected = Counter(zip(tokens.tolist(), nodes.tolist(), strict=True))
    actual = zip(
        *(values.tolist() for values in count_pairs(tokens, nodes)), strict=True
    )
    assert list(actual) == sorted((*pair, count) for pair, count in expected.items())
