"""NumPy helpers for processing a batch of rows within a task."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single contiguous array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(
        cls, texts: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.dtype(np.uint8)
    ) -> "Ragged":
        """Build from string or binary values, viewing their bytes as ``dtype``. Nulls become empty rows."""
        filled = combine_chunks(texts.cast(pa.large_binary())).fill_null(b"")
        if not len(filled):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // dtype.itemsize)

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow array of numeric lists. Null lists become empty rows."""
        lists = combine_chunks(lists)
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Build from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in range(len(sorted_rows)):
            sorted_rows[row].sort()
        is_first = np.zeros(len(self.values), bool)
        is_first[run_starts(sorted_rows.values)] = is_first[
            self.offsets[:-1][self.lengths > 0]
        ] = True
        return sorted_rows.where(is_first)

    def reduce(
        self, ufunc: np.ufunc, values: np.ndarray, dtype: type | None = None
    ) -> np.ndarray:
        """Reduce ``values``, which must align with ``self.values``, per row. Empty rows yield 0."""
        result = np.zeros(len(self), dtype or values.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(
            values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def padded(self) -> np.ndarray:
        """Return the rows as a zero-padded matrix."""
        matrix = np.zeros((len(self), self.lengths.max(initial=0)), self.values.dtype)
        matrix[np.arange(matrix.shape[1]) < self.lengths[:, None]] = self.values
        return matrix

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow array with one binary value per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )
