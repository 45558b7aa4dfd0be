"""Document tokenization with a byte-level BPE transducer, and streaming decoding of token ids.

The vocabulary is a ranks file: each line holds a Base64-encoded token, a space and its id. There are no special tokens.
All operators run row by row without a shuffle: null and duplicate ids pass through, and empty input gives empty output.
"""

from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.arrays import Ragged
from tidymart.llm.corpus import split_batches
from tidymart.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    TOKEN_DTYPE,
    CachingEncoder,
    sanitize_texts,
    broadcast_vocabulary,
)
from tidymart.llm.transducer import BpeTransducer
from tidymart.llm.utf8 import Utf8StreamDecoder

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern. BPE merges never cross the boundaries between its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
IDS_PER_CHUNK = 4096


class Codec:
    """BPE encoder and decoder for a ranks file."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line.strip())
        self.ranks = {b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def encoder(self) -> CachingEncoder:
        """An encoder that pre-tokenizes text with ``SPLIT_PATTERN`` and runs each piece through the transducer."""
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        encode_piece = BpeTransducer(self.ranks).encode

        def encode_words(words: pa.Array) -> Ragged:
            texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
            ids = [
                b"".join([encode_piece(piece.encode()) for piece in pretokenize(text)])
                for text in texts
            ]
            return Ragged.of_bytes(pa.array(ids, pa.large_binary()), TOKEN_DTYPE)

        return CachingEncoder(encode_words)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id. The last entry is the fallback for all higher ids."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [
                id_to_token.get(rank, "\ufffd".encode())
                for rank in range(max(id_to_token) + 2)
            ],
            pa.large_binary(),
        )

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of ids incrementally. A character whose bytes span tokens is emitted once it is complete."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
            yield decoder.feed(
                tokens.buffers()[2].to_pybytes()[: tokens.total_values_length]
            )
        yield decoder.finish()

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to a string."""
        rows = (ids[row] for row in range(len(ids)))
        chunks = (
            [
                row[start : start + IDS_PER_CHUNK]
                for start in range(0, len(row), IDS_PER_CHUNK)
            ]
            for row in rows
        )
        return pa.array(
            ["".join(self.stream(row_chunks)) for row_chunks in chunks], pa.string()
        )


@lru_cache(maxsize=1)
def _get_codec(ranks_file: bytes) -> Codec:
    """Return a codec cached per process, so that tasks reuse its transducer states and word cache."""
    return Codec(ranks_file)


def encode_documents(
    docs: DataFrame, ranks_path: str | None = None, *, decode: bool = False
) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``n_tokens`` and ``ids``, packed as little-endian uint32 values.

    With ``decode``, the ids are also decoded into a ``decoded`` column in the same pass, to verify the round trip.
    Texts are never truncated. A null or empty text yields no ids.
    """
    ranks_broadcast = broadcast_vocabulary(docs.sparkSession, ranks_path, DEFAULT_RANKS)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODING_BATCH_BYTES):
            codec = _get_codec(ranks_broadcast.value)
            ids = codec.encoder.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(ids)} if decode else {})
            )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if decode else ""
    )
    return sanitize_texts(docs).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids``, packed as in :func:`encode_documents`, into ``doc_id`` and ``text``.

    Null ids decode to an empty string. Unknown ids and invalid UTF-8 decode to U+FFFD. Trailing bytes after the last
    complete id are ignored.
    """
    ranks_broadcast = broadcast_vocabulary(
        encoded.sparkSession, ranks_path, DEFAULT_RANKS
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _get_codec(ranks_broadcast.value).decode(
                Ragged.of_bytes(batch["ids"], TOKEN_DTYPE)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    aligned_ids = F.substring(
        "ids", 1, F.length("ids") - F.length("ids") % TOKEN_DTYPE.itemsize
    ).alias("ids")
    return encoded.select(F.col("doc_id").cast("long"), aligned_ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )
