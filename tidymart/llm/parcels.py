"""Shuffle large numbers of small values as compressed arrays, costing a few bytes per value instead of a full row."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tidymart.llm.arrays import run_starts

OVERFLOW_THRESHOLD = 0xFFFF


def _pack_small_ints(compressor: zstandard.ZstdCompressor, values: np.ndarray) -> bytes:
    """Compress low bytes, high bytes and full-width values >= ``OVERFLOW_THRESHOLD`` as separately coded blocks."""
    codes = np.minimum(values, OVERFLOW_THRESHOLD).astype(np.uint16)
    parts = (
        codes.astype(np.uint8),
        (codes >> 8).astype(np.uint8),
        values.compress(codes == OVERFLOW_THRESHOLD),
    )
    stream = compressor.compressobj(sum(part.nbytes for part in parts) + 4)
    blocks = [
        stream.compress(part.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(
        [*blocks, stream.compress(len(values).to_bytes(4, "little")), stream.flush()]
    )


def _unpack_small_ints(payloads: Iterable[bytes], dtype: type) -> np.ndarray:
    """Decode decompressed payloads into one array, concatenating them before widening to ``dtype``."""
    low_bytes = bytearray()
    high_bytes = bytearray()
    overflow_bytes = bytearray()
    for payload in map(memoryview, payloads):
        n_values = int.from_bytes(payload[-4:], "little")
        low_bytes += payload[:n_values]
        high_bytes += payload[n_values : 2 * n_values]
        overflow_bytes += payload[2 * n_values : -4]
    codes = np.frombuffer(high_bytes, np.uint8).astype(np.uint16) << 8 | np.frombuffer(
        low_bytes, np.uint8
    )
    values = codes.astype(dtype)
    values[np.flatnonzero(codes == OVERFLOW_THRESHOLD)] = np.frombuffer(
        overflow_bytes, dtype
    )
    return values


@dataclass(frozen=True)
class BucketCodec:
    """Encode arrays as rows with a ``bucket`` id and one binary column per field. ``fields`` maps names to dtypes.

    Fields in ``small`` use a more compact encoding for non-negative values that are mostly below
    ``OVERFLOW_THRESHOLD``.
    """

    fields: Mapping[str, type]
    small: Collection[str] = ()

    @property
    def schema(self) -> str:
        """The Spark schema of the encoded rows."""
        return ", ".join(["bucket long", *[f"{name} binary" for name in self.fields]])

    def _column(self, name: str, chunks: Sequence[np.ndarray]) -> pa.Array:
        compressor = zstandard.ZstdCompressor(1)
        flat_chunks = (
            chunk.astype(self.fields[name], copy=False).ravel() for chunk in chunks
        )
        if name in self.small:
            return pa.array(
                [_pack_small_ints(compressor, chunk) for chunk in flat_chunks],
                pa.binary(),
            )
        return pa.array(
            [compressor.compress(chunk.tobytes()) for chunk in flat_chunks], pa.binary()
        )

    def deal(self, buckets: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
        """Partition the arrays along the first axis and encode one row per bucket, preserving order within buckets."""
        order = np.argsort(buckets, kind="stable")
        starts = run_starts(buckets[order])
        columns = {"bucket": buckets[order[starts]].astype(np.int64)}
        for name, values in zip(self.fields, arrays, strict=True):
            columns[name] = self._column(
                name, np.split(values.take(order, axis=0), starts)[1:]
            )
        return pa.record_batch(columns)

    def wrap(self, bucket: int, *arrays: np.ndarray) -> pa.Table:
        """Encode the arrays as a single row. They may differ in length."""
        columns = {
            name: self._column(name, [values])
            for name, values in zip(self.fields, arrays, strict=True)
        }
        return pa.table({"bucket": pa.array([bucket], pa.int64()), **columns})

    def open(self, rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Decode the rows into one concatenated array per field, skipping null or empty payloads."""
        decompressor = zstandard.ZstdDecompressor()
        arrays = []
        for name, dtype in self.fields.items():
            payloads = map(
                decompressor.decompress, filter(None, rows[name].to_pylist())
            )
            arrays.append(
                _unpack_small_ints(payloads, dtype)
                if name in self.small
                else np.frombuffer(b"".join(payloads), dtype)
            )
        return arrays
