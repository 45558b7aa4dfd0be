"""Byte-pair encoding (BPE) as a lazily determinized finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded alone, yields the same two
tokens (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). This defines a transducer
that picks token boundaries nondeterministically. Its deterministic form tracks all candidates at once and buffers bytes
until the remaining candidates agree on their encoding. The lookahead is bounded by the vocabulary, not by the text.
"""

import struct
from collections.abc import Mapping

MAX_TRANSITIONS = 400_000

_NO_MERGE = 1 << 62
_pack_id = struct.Struct("<I").pack


class BpeTransducer:
    """Encodes bytes as packed token ids. ``ranks`` maps each token to its id, which is also its merge rank.

    A state consists of the buffered bytes and, for each of their prefixes, the length of its last token. States
    and transitions are built lazily, and the cache is cleared once it exceeds ``max_transitions``.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        if (
            not all(bytes([byte]) in ranks for byte in range(256))
            or max(map(len, ranks)) > 255
        ):
            raise ValueError(
                "A byte-level vocabulary needs a token for every byte, and none of over 255 bytes"
            )
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return the packed ids of a piece of text. As in ``tiktoken``, a piece that is a token is never split."""
        if len(self._transitions) > self._max_transitions:
            self._forget()
        transitions = self._transitions
        state = 0
        output = bytearray()
        for byte in piece:
            state, emitted = transitions.get(state + byte) or self._add_transition(
                state, byte
            )
            output += emitted
        output += self._states[state >> 8][2]
        return (
            _pack_id(self._ranks[piece])
            if len(output) > 4 and piece in self._ranks
            else bytes(output)
        )

    @property
    def longest_lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._state_of))

    def _forget(self) -> None:
        # State ids are multiples of 256, so state + byte is a unique transition key.
        self._state_of = {b"": 0}
        self._states = [(b"", b"\0", b"")]
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._neighbours: dict[int, bool] = {}

    def _merged(self, data: bytes) -> list[bytes]:
        """Apply BPE merges, lowest rank first and leftmost on ties."""
        parts = [data[index : index + 1] for index in range(len(data))]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, _NO_MERGE)
                for left, right in zip(parts, parts[1:], strict=False)
            ]
            if min(ranks) == _NO_MERGE:
                break
            merge_index = ranks.index(min(ranks))
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return parts

    def _may_follow(self, previous: bytes, token: bytes) -> bool:
        pair_key = self._ranks.get(previous, -1) << 32 | self._ranks[token]
        allowed = self._neighbours.get(pair_key)
        if allowed is None:
            expected = [previous, token] if previous else [token]
            allowed = self._neighbours[pair_key] = (
                self._merged(previous + token) == expected
            )
        return allowed

    def _ids_up_to(self, buffer: bytes, last_lengths: bytes, end: int) -> bytes:
        ids = b""
        while end:
            start = end - last_lengths[end]
            ids = _pack_id(self._ranks[buffer[start:end]]) + ids
            end = start
        return ids

    def _add_transition(self, state: int, byte: int) -> tuple[int, bytes]:
        buffer, last_lengths, _ = self._states[state >> 8]
        buffer += bytes([byte])
        candidate_starts, last_length = [], 0
        for start in range(len(buffer)):
            suffix = buffer[start:]
            if suffix in self._unfinished:
                candidate_starts.append(start)
            if not last_length and suffix in self._ranks:
                last_length = len(suffix) * self._may_follow(
                    buffer[start - last_lengths[start] : start], suffix
                )
        last_lengths += bytes([last_length])

        emit_end = len(buffer)
        for boundary in candidate_starts:
            while boundary != emit_end:
                if boundary > emit_end:
                    boundary -= last_lengths[boundary]
                else:
                    emit_end -= last_lengths[emit_end]

        rest = buffer[emit_end:]
        if rest not in self._state_of:
            rest_lengths = b"\0" + last_lengths[emit_end + 1 :]
            self._state_of[rest] = len(self._states) << 8
            self._states.append(
                (rest, rest_lengths, self._ids_up_to(rest, rest_lengths, len(rest)))
            )
        result = self._transitions[state + byte] = self._state_of[
            rest
        ], self._ids_up_to(buffer, last_lengths, emit_end)
        return result
