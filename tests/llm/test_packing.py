"""Test that packing assigns each token to exactly one piece and fills context windows and training steps."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_prose
from tests.llm.test_bpe import TEXTS
from tidymart.llm.packing import balance_steps, pack_documents, plan_sequences
from tidymart.llm.tokenizing import tokenizer_encoder


def test_assigns_documents_to_tiers_and_fills_gaps_with_shorter_documents():
    sequences = plan_sequences([14, 4, 3, 2, 2], tiers=[4, 8])
    plan = [
        (window, [(piece.document, piece.length) for piece in pieces])
        for window, pieces in sequences
    ]
    assert plan == [
        (8, [(0, 8)]),
        (8, [(0, 6), (4, 2)]),
        (4, [(1, 4)]),
        (4, [(2, 3), (3, 1)]),
        (4, [(3, 1)]),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=30))
def test_plan_covers_each_token_once_and_only_last_window_needs_padding(lengths):
    plan = list(plan_sequences(lengths, [4, 8, 16]))
    positions = sorted(
        (p.document, p.start + pos)
        for _, pieces in plan
        for p in pieces
        for pos in range(p.length)
    )
    assert positions == [
        (document, pos)
        for document, length in enumerate(lengths)
        for pos in range(length)
    ]
    padding = [
        window - sum(piece.length for piece in pieces) for window, pieces in plan
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_steps_use_single_tier_and_balance_tokens_and_cost():
    windows = np.array([8] * 41 + [4] * 16)
    costs = np.arange(57) % 41 + 100
    steps = balance_steps(windows, costs, step_tokens=32)
    assert all(len(set(windows[steps == step])) == 1 for step in steps)
    assert sorted(np.bincount(steps, windows)) == [8] + [32] * 12
    assert len(set(np.bincount(steps, costs))) == 3


@settings(deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir, plain_ids, texts):
    ids = tokenizer_encoder(
        Path(tokenizer_dir, "byte_bpe_50k.json").read_bytes()
    ).encode(pa.array(texts, pa.string()))
    assert [ids[row].tolist() for row in range(len(ids))] == list(map(plain_ids, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="must be byte-level"):
        tokenizer_encoder(
            json.dumps({"pre_tokenizer": {"type": "Whitespace"}}).encode()
        )


def test_pieces_reconstruct_documents_and_fill_sequences_regardless_of_partitioning(
    spark, plain_ids
):
    rng = random.Random(0)
    typical_texts = [random_prose(rng, rng.randint(1, 40)) for _ in range(200)]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, random_prose(rng, 2000), *typical_texts]))
    docs = documents(spark, list(texts.items()))
    pieces = pack_documents(docs, shard_bytes=200_000).collect()
    assert_same_rows(
        pack_documents(docs.repartition(5), shard_bytes=200_000), map(tuple, pieces)
    )

    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.window]
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id, piece.window] += piece.length
    padding = [
        window - n_tokens
        for (_, window), n_tokens in sequence_lengths.items()
        if n_tokens != window
    ]
    assert len(padding) <= 3 and min(padding, default=0) >= 0


def test_packs_rows_with_null_or_duplicate_ids(spark, tokenizer_dir):
    pieces_df = pack_documents(
        documents(spark, [(None, "one"), (1, "one"), (1, "one")])
    )
    assert Counter(collect_rows(pieces_df.select("doc_id", "length", "window"))) == {
        (None, 2, 128): 1,
        (1, 2, 128): 2,
    }
