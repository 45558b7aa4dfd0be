"""Vectorised word hashing and shingling match a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidymart.llm.arrays import Ragged
from tidymart.llm.words import shingles, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x00\u00a0", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    actual = shingles(
        split_words(
            Ragged.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])
        ).hashes(),
        size,
    )
    tokenized = [(text or "").encode().lower().split() for text in texts]
    expected = [
        [
            tuple(row[pos : pos + size])
            for pos in range(max(len(row) - size + 1, bool(row)))
        ]
        for row in tokenized
    ]
    assert actual.lengths.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            actual.values.tolist(),
            [shingle for row in expected for shingle in row],
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )


def test_long_words_are_hashed_without_truncation():
    texts = [
        "x" * 999 + "a",
        "x" * 999 + "b",
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
    ]
    assert len(set(split_words(Ragged.of_bytes(pa.array(texts))).hashes().values)) == 4
