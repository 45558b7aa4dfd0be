"""Fast byte-level BPE tokenization that encodes each distinct word once and caches the result.

Token ids are serialized as binary arrays of little-endian unsigned 32-bit integers, which a trainer can memory-map.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidymart.llm.arrays import Ragged, lengths_to_offsets
from tidymart.llm.corpus import batch_slices, select_texts

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_BYTES = 14 << 20
ENCODING_BATCH_BYTES = 2 << 20

_STALE_FRACTION = 0.8
_WORDS_PER_CALL = 256
# True for bytes that never start the UTF-8 encoding of a Unicode whitespace character.
_IS_NON_SPACE_LEAD_BYTE = ~np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast a vocabulary file to the executors. ``path`` defaults to ``default_name`` in ``$TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast(
        Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
    )


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _split_at_word_starts(texts: Ragged) -> Ragged:
    """Split before each space followed by a visible character, where the byte-level regex always splits too."""
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.offsets] = True
    spaces = np.flatnonzero(texts.values[:-1] == ord(" "))
    is_boundary[
        spaces[
            _IS_NON_SPACE_LEAD_BYTE[texts.values[spaces + 1]] & ~is_boundary[spaces + 1]
        ]
    ] = True
    return Ragged(texts.values, np.flatnonzero(is_boundary))


class CachingEncoder:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    Frequent words appear early, so a full cache is frozen rather than evicted. It is cleared when most of a batch's
    distinct words miss, for example after a change of language.
    """

    def __init__(self, encode_words: Callable[[pa.Array], Ragged]):
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the token ids of each text."""
        batches = list(batch_slices(texts, ENCODING_BATCH_BYTES)) or [slice(0)]
        ids = Ragged.concatenate(
            [self._encode(Ragged.of_bytes(texts[batch])) for batch in batches]
        )
        pa.default_memory_pool().release_unused()
        return ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), Ragged.of_matrix(
            np.empty((0, 0), TOKEN_DTYPE)
        )

    def _encode(self, texts: Ragged) -> Ragged:
        words = _split_at_word_starts(texts)
        dict_array = pa.concat_arrays(
            [self._words, words.to_binary()]
        ).dictionary_encode()
        indices = dict_array.indices.to_numpy()[len(self._words) :]
        misses = dict_array.dictionary[len(self._words) :]
        ids_by_word = Ragged.concatenate([self._ids, self._encode_words(misses)])
        if self._words.nbytes + self._ids.values.nbytes < CACHE_BYTES:
            self._words, self._ids = dict_array.dictionary, ids_by_word
        elif len(misses) > max(
            _STALE_FRACTION * np.count_nonzero(np.bincount(indices)), _WORDS_PER_CALL
        ):
            self._forget()
        ids = ids_by_word.take(indices)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )


def _require_plain_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not is_plain_byte_level
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
    ):
        raise ValueError(
            "The tokenizer must be byte-level, with the usual split and no normalizer or prefix space"
        )
    if not all(token["special"] for token in definition["added_tokens"]):
        raise ValueError(
            "The tokenizer's added tokens must all be special, since others could span words"
        )


@lru_cache(maxsize=1)
def tokenizer_encoder(definition: bytes) -> CachingEncoder:
    """Return the per-process encoder for a ``tokenizers`` file. Special token strings are encoded as plain text."""
    _require_plain_byte_level(json.loads(definition))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(index) or "")
            for index in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_words(new_words: pa.Array) -> Ragged:
        # Call overhead dominates for single words, so encode them in chunks and split the ids by token byte length.
        words = Ragged.of_bytes(new_words)
        first_byte, second_byte = (
            words.values.take(words.offsets[:-1] + offset, mode="clip")
            for offset in (0, 1)
        )
        can_concat = (
            (words.lengths > 1)
            & (first_byte == ord(" "))
            & _IS_NON_SPACE_LEAD_BYTE[second_byte]
        )
        is_chunk_start = np.append(
            ~can_concat | (np.arange(len(words)) % _WORDS_PER_CALL == 0), True
        )
        chunks = (
            Ragged(words.values, words.offsets[is_chunk_start])
            .to_binary()
            .cast(pa.string())
            .to_pylist()
        )
        encodings = (
            tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.concatenate(
            [
                np.empty(0, TOKEN_DTYPE),
                *(np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings),
            ]
        )
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), words.offsets)
        )

    return CachingEncoder(encode_words)
