"""Incremental UTF-8 decoding for chunked input, such as streamed token bytes."""

BETWEEN, INVALID, NEEDS_1, NEEDS_2, NEEDS_3, AFTER_E0, AFTER_ED, AFTER_F0, AFTER_F4 = (
    range(9)
)

# Well-formed byte sequences from the Unicode standard, as (state, lowest byte, highest byte, next state).
_TRANSITION_RANGES = (
    (BETWEEN, 0x00, 0x7F, BETWEEN),
    (BETWEEN, 0xC2, 0xDF, NEEDS_1),
    (BETWEEN, 0xE0, 0xE0, AFTER_E0),
    (BETWEEN, 0xE1, 0xEC, NEEDS_2),
    (BETWEEN, 0xED, 0xED, AFTER_ED),
    (BETWEEN, 0xEE, 0xEF, NEEDS_2),
    (BETWEEN, 0xF0, 0xF0, AFTER_F0),
    (BETWEEN, 0xF1, 0xF3, NEEDS_3),
    (BETWEEN, 0xF4, 0xF4, AFTER_F4),
    (NEEDS_1, 0x80, 0xBF, BETWEEN),
    (NEEDS_2, 0x80, 0xBF, NEEDS_1),
    (NEEDS_3, 0x80, 0xBF, NEEDS_2),
    (AFTER_E0, 0xA0, 0xBF, NEEDS_1),
    (AFTER_ED, 0x80, 0x9F, NEEDS_1),
    (AFTER_F0, 0x90, 0xBF, NEEDS_2),
    (AFTER_F4, 0x80, 0x8F, NEEDS_2),
)
_TRANSITIONS = {
    (state, byte): target
    for state, low, high, target in _TRANSITION_RANGES
    for byte in range(low, high + 1)
}


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes that form an incomplete character.

    The state machine resynchronizes at every lead byte, so the last three bytes determine its state.
    """
    state, n_pending = BETWEEN, 0
    for byte in data[-3:]:
        if (state, byte) not in _TRANSITIONS:
            state, n_pending = BETWEEN, 0
        state = _TRANSITIONS.get((state, byte), INVALID)
        n_pending = 0 if state in (BETWEEN, INVALID) else n_pending + 1
    return n_pending


class Utf8StreamDecoder:
    """Incremental decoder that emits each character as soon as it is complete. Invalid bytes become U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk, buffering any incomplete trailing character."""
        data = self._held + data
        end = len(data) - _count_incomplete_bytes(data)
        self._held = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ended mid-character and an empty string otherwise."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
