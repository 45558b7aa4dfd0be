"""Hierarchical multi-length packing of documents into training sequences.

Short documents do not need a long context window, and attention is cheaper in a short one. Packing therefore uses
several window sizes, called tiers. Every training step draws the same number of tokens from a single tier.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.arrays import Ragged, lengths_to_offsets
from tidymart.llm.corpus import count_shards
from tidymart.llm.tiles import map_tiles
from tidymart.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    sanitize_texts,
    broadcast_vocabulary,
    tokenizer_encoder,
)

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "window long, step_id long"
)

_IDS_PER_SHARD = 1 << 32


class Piece(NamedTuple):
    """A contiguous span of tokens from one document. Pieces sort by length."""

    length: int
    document: int
    start: int


def _fill_gap(gap: int, pending: list[Piece]) -> Iterator[Piece]:
    """Fill a gap with the longest pending pieces that fit. If none fits, split the shortest and requeue the rest."""
    while gap and pending:
        n_fitting = bisect_right(pending, gap, key=lambda piece: piece.length)
        piece = pending.pop(max(n_fitting - 1, 0))
        if piece.length > gap:
            insort(
                pending, Piece(piece.length - gap, piece.document, piece.start + gap)
            )
            piece = piece._replace(length=gap)
        gap -= piece.length
        yield piece


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each sequence's window size and pieces for the given document lengths. Only the last may be partial.

    Each document is split into full windows of the longest tier, and the remainder goes to the shortest tier that fits
    it. Tiers are packed longest first, so their gaps can be filled with pieces from any shorter tier.
    """
    windows = sorted(tiers, reverse=True)
    pending = []
    for doc_index, length in enumerate(lengths):
        remainder = length % windows[0]
        for start in range(0, length - remainder, windows[0]):
            yield windows[0], [Piece(windows[0], doc_index, start)]
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()
    for window, next_window in zip(windows, [*windows[1:], 0], strict=True):
        while pending and pending[-1].length > next_window:
            yield window, list(_fill_gap(window, pending))


def balance_steps(
    windows: np.ndarray, costs: np.ndarray, step_tokens: int
) -> np.ndarray:
    """Assign each sequence to a step of ``step_tokens`` tokens from one tier. A tier's last step may be partial.

    Sequences are assigned in serpentine order by descending cost, to balance run time across the steps of a tier.
    """
    steps = np.zeros(len(windows), np.int64)
    n_steps = 0
    for window in np.unique(windows):
        indices = np.flatnonzero(windows == window)
        indices = indices[np.argsort(-costs[indices], kind="stable")]
        n_full_steps, n_remaining = divmod(len(indices), step_tokens // window)
        round_index, position = np.divmod(
            np.arange(len(indices) - n_remaining), max(n_full_steps, 1)
        )
        assignments = np.where(round_index % 2, n_full_steps - 1 - position, position)
        steps[indices] = n_steps + np.concatenate(
            [assignments, np.full(n_remaining, n_full_steps)]
        )
        n_steps += n_full_steps + (n_remaining > 0)
    return steps


def _pack_shard(
    shard_id: int,
    doc_ids: pa.ChunkedArray,
    token_ids: Ragged,
    tiers: Sequence[int],
    step_tokens: int,
) -> pa.Table:
    windows, piece_lists = zip(
        *plan_sequences(token_ids.lengths.tolist(), tiers), strict=True
    )
    lengths, doc_indices, starts = np.array(
        [piece for pieces in piece_lists for piece in pieces]
    ).T
    sequences = Ragged(
        lengths, lengths_to_offsets([len(pieces) for pieces in piece_lists])
    )
    windows = np.array(windows)
    steps = balance_steps(windows, sequences.reduce(np.add, lengths**2), step_tokens)
    token_offsets = lengths_to_offsets(lengths)

    text_order = np.lexsort((starts, doc_indices))
    sequence_indices = sequences.owners[text_order]
    doc_indices = doc_indices[text_order]
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts[text_order],
            "length": lengths[text_order],
            "ids": Ragged(
                token_ids.values, lengths_to_offsets(lengths[text_order])
            ).to_binary(),
            "doc_tokens": token_ids.lengths[doc_indices],
            "sequence_id": shard_id * _IDS_PER_SHARD + sequence_indices,
            "offset": token_offsets[text_order]
            - token_offsets[sequences.offsets[sequence_indices]],
            "window": windows[sequence_indices],
            "step_id": shard_id * _IDS_PER_SHARD + steps[sequence_indices],
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    tiers: Sequence[int] = (128, 256, 512, 1024),
    separator_id: int = 0,
    step_tokens: int = 16_384,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, append the separator to each, and pack every token into exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length`` and ``ids``, ``doc_tokens``,
    its ``sequence_id`` and ``offset`` within that sequence, and the sequence's ``window`` and ``step_id``.

    Documents are hash-partitioned into shards of about ``shard_bytes`` of text, which mixes the sources and makes the
    result independent of input partitioning and task retries. At most one sequence per shard needs padding.

    A null or empty text produces only the separator, and a long text spans multiple sequences. Every row is packed,
    including rows with null or duplicate ids. Length ties are broken by id. Empty input produces empty output.
    """
    if not tiers or min(tiers) < 1 or step_tokens < max(tiers):
        raise ValueError(
            "Tiers must be positive window sizes, none larger than step_tokens"
        )
    vocab_broadcast = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids = (
            tokenizer_encoder(vocab_broadcast.value)
            .encode(shard["text"])
            .ended_with(separator_id)
        )
        return _pack_shard(
            shard["shard"][0].as_py(), shard["doc_id"], token_ids, tiers, step_tokens
        )

    texts = sanitize_texts(docs)
    shard_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(count_shards(texts, shard_bytes))
    )
    return map_tiles(
        texts.withColumn("shard", shard_id),
        ["shard"],
        pack,
        PIECE_SCHEMA,
        tokenizer_encoder.cache_clear,
    )
