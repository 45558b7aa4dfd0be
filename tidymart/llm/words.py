"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word.

Words are delimited by ASCII whitespace, and A-Z is lowercased. Words and word n-grams are represented by
64-bit hashes.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np

from tidymart.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        (ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = build_translation_table(whitespace)


@dataclass(frozen=True)
class WordSpans:
    """Words of a batch of texts, as spans of ``data``. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Return each text's word hashes, optionally hashing only the first ``prefix_bytes`` bytes of each word."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        heads = uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads) + lengths.astype(np.uint64) * _STRIDE

        long_words = np.flatnonzero(lengths > 8)
        n_tails = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tails)
        offset = 8 * concat_ranges(np.ones_like(n_tails), n_tails)
        tails = (
            uint64_view[self.starts[word_idx] + offset]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        tail_hashes = mix64(mix64(tails) + offset.astype(np.uint64) * _STRIDE)
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tails)[:-1]
        )
        return Ragged(hashes, self.offsets)


def split_words(texts: Ragged, table: bytes = WHITESPACE_TABLE) -> WordSpans:
    """Split UTF-8 encoded texts into words, using a ``table`` from :func:`build_translation_table`."""
    data = texts.values.tobytes().translate(table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return WordSpans(
        data,
        starts,
        inclusive_ends - starts + 1,
        np.searchsorted(starts, texts.offsets),
    )


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hashes of the n-grams after appending one word to each."""
    return mix64(ngram_hashes * _STRIDE + word_hashes)


def shingles(words: Ragged, size: int) -> Ragged:
    """Hash each text's ``size``-word shingles. A shorter text yields one shingle, or none if it has no words."""
    n_shingles = np.where(words.lengths > 0, np.maximum(words.lengths - size + 1, 1), 0)
    padded_offsets = words.offsets + np.arange(len(words) + 1) * (size - 1)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.lengths)] = words.values
    hashes = padded[:-size]
    for shift in range(1, size):
        hashes = extend(hashes, padded[shift : shift - size])
    return Ragged(
        hashes[concat_ranges(padded_offsets[:-1], n_shingles)],
        lengths_to_offsets(n_shingles),
    )
