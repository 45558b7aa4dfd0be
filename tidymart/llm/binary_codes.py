"""Binary quantization with one bit per dimension for unbiased inner product estimates (Gao and Long, "RaBitQ", 2024).

A unit vector is randomly rotated and encoded as the signs of the result. Its *correction factor* is its inner product
with the normalized sign vector. Dividing by that factor makes the code's inner product with any query vector an
unbiased estimate, and the factor also bounds the estimation error. The query vector needs only low precision: it is
quantized to one byte per dimension, with stochastic rounding to keep the estimate unbiased.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_MIDDLE_LEVEL = 127.5


@lru_cache(maxsize=8)
def rotation(n_dimensions: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, n_dimensions]).standard_normal(
            (n_dimensions, n_dimensions)
        )
    )
    return q * np.sign(np.diag(r))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Codes(NamedTuple):
    """Quantized vectors, one per row: packed sign bits, correction factor, 8-bit levels and quantization step."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        """Select the given rows."""
        return Codes(*(field[indices] for field in self))


def encode(unit_vectors: np.ndarray, seed: int) -> Codes:
    """Rotate and quantize unit vectors."""
    n_dimensions = unit_vectors.shape[1]
    rotated = unit_vectors @ rotation(n_dimensions, seed)
    step = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
    dither = np.random.default_rng([seed, n_dimensions, 2]).random(n_dimensions)
    levels = np.clip(rotated / step[:, None] + _MIDDLE_LEVEL + dither, 0, 255).astype(
        np.uint8
    )
    factor = np.abs(rotated).sum(axis=1) / np.sqrt(n_dimensions)
    return Codes(np.packbits(rotated > 0, axis=1), factor, levels, step)


def estimate(left: Codes, right: Codes, n_dimensions: int) -> np.ndarray:
    """Estimate pairwise inner products from the levels of ``left`` (rows) and the signs of ``right`` (columns)."""
    dequantized = (left.levels - _MIDDLE_LEVEL) * left.step[:, None]
    signs = 2.0 * np.unpackbits(right.signs, axis=1, count=n_dimensions) - 1
    return dequantized.astype(np.float32) @ (
        signs.T / (right.factor * np.sqrt(n_dimensions))
    ).astype(np.float32)


def error_bound(
    left: Codes, right: Codes, n_dimensions: int, min_cosine: float, n_sigmas: float
) -> np.ndarray:
    """Bound each pair's underestimation error, assuming a true cosine of at least ``min_cosine`` (non-negative).

    The sign error is one coordinate of a random direction, scaled by the components of the code and the query vector
    orthogonal to the encoded vector. The level error is a sum of independent rounding errors. The combined error
    exceeds ``n_sigmas`` standard deviations with probability below ``exp(-n_sigmas ** 2 / 2)``.
    """
    sign_variance = (
        np.maximum(1 - right.factor**2, 0)
        * (1 - min_cosine**2)
        / max(n_dimensions - 1, 1)
    )
    variances = (left.step[:, None] ** 2 / 4).astype(np.float32) + sign_variance.astype(
        np.float32
    )
    return np.sqrt(variances) * (n_sigmas / right.factor).astype(np.float32)
