"""Test that the BPE transducer matches ``tiktoken`` and the streaming decoder restores the original text."""

import codecs
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_prose
from tidymart.llm import tokenizing
from tidymart.llm.bpe import SPLIT_PATTERN, Codec, decode_documents, encode_documents
from tidymart.llm.transducer import BpeTransducer
from tidymart.llm.utf8 import Utf8StreamDecoder

TEXT_FRAGMENTS = [
    *"as't1.= \n\t\x1c\x85\u00a0\u2003\u3000é日📦",
    "ll",
    "the",
    "ing",
    "  ",
    "....",
]
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff"
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request, tokenizer_dir):
    codec = Codec((path := Path(tokenizer_dir, request.param)).read_bytes())
    return str(path), codec, make_tiktoken_encoding(codec.ranks)


@settings(deadline=None)
@given(TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, texts):
    _, codec, reference = vocabulary
    ids = codec.encoder.encode(pa.array(texts, pa.string()))
    assert [ids[row].tolist() for row in range(len(ids))] == list(
        map(reference.encode_ordinary, texts)
    )
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1)),
)
def test_transducer_respects_merge_order_after_state_eviction(tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(str.encode, tokens)]
        )
    }
    transducer = BpeTransducer(ranks, max_transitions=20)
    reference = make_tiktoken_encoding(ranks)
    for piece in pieces:
        assert transducer.encode(piece.encode()) == pack_token_ids(
            reference.encode(piece)
        )


def test_lookahead_is_bounded_for_long_input(vocabulary):
    transducer = BpeTransducer(vocabulary[1].ranks)
    transducer.encode(
        b"a" * 20_000 + "".join(random_prose(random.Random(0), 100).split()).encode()
    )
    assert transducer.longest_lookahead < 32


def test_full_cache_does_not_affect_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 1000)
    _, codec, reference = vocabulary
    for text in (random_prose(random.Random(seed), 200) for seed in range(3)):
        assert codec.encoder.encode(
            pa.array([text])
        ).values.tolist() == reference.encode_ordinary(text)


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=4).map(bytes)))
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_stream_emits_multibyte_character_on_its_last_token(vocabulary):
    codec = vocabulary[1]
    chunks = [np.array([codec.ranks[bytes([byte])]]) for byte in "a📦".encode()]
    assert list(codec.stream(chunks)) == ["a", "", "", "", "📦", ""]


def test_documents_round_trip_exactly(spark, frame, vocabulary):
    path, _, reference = vocabulary
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (99, random_prose(random.Random(0), 9000)),
    ]
    encoded_df = encode_documents(documents(spark, rows), path)
    expected_ids = [
        (doc_id, reference.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df,
        [(doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected_ids],
    )

    # Simulate corrupt rows: null ids, and an out-of-vocabulary id followed by a trailing byte.
    corrupt_df = frame(
        "doc_id long, ids binary", [(-1, None), (-2, pack_token_ids([2**31]) + b"x")]
    )
    decoded_df = decode_documents(encoded_df.drop("n_tokens").union(corrupt_df), path)
    assert_same_rows(
        decoded_df,
        [(-1, ""), (-2, "\ufffd"), *[(doc_id, text or "") for doc_id, text in rows]],
    )
