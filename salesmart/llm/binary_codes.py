"""Binary quantization with a random rotation and error bounds (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and stored as sign bits plus a *correction factor*: the cosine
similarity between the vector and its sign vector. The inner product of the sign vector with another
vector, divided by that factor, is an unbiased estimate of the true inner product. The other vector
is quantized to four bits per component with stochastic rounding, which is also unbiased.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_MAX_QUANTIZATION_LEVEL = 15


class QuantizedVectors(NamedTuple):
    """Per-vector packed ``signs``, correction ``factor``, packed 4-bit ``levels`` and ``step``."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    def estimates(self) -> np.ndarray:
        """Estimate pairwise inner products; entry (i, j) uses the signs of i and levels of j."""
        signs = np.unpackbits(self.signs, axis=1) * np.float32(2) - 1
        levels = np.hstack([self.levels >> 4, self.levels & 15]) - np.float32(
            _MAX_QUANTIZATION_LEVEL / 2
        )
        scaled_signs = signs / (self.factor[:, None] * signs.shape[1] ** 0.5)
        return scaled_signs @ (levels * self.step[:, None]).T

    def deviations(self, cosines: np.ndarray | float) -> np.ndarray:
        """Return upper bounds on the estimates' standard deviations, given the true ``cosines``."""
        factor = self.factor[:, None]
        sign_variance = (
            (1 - factor**2) / (8 * self.signs.shape[1] - 1) * (1 - cosines**2)
        )
        return np.sqrt(sign_variance + self.step**2 / 4) / factor


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random rotation and dither offsets for stochastic rounding.

    The output dimension is rounded up to a multiple of 64 so that codes fill whole words.
    """
    num_bits = -(-dimensions // _WORD_BITS) * _WORD_BITS
    rng = np.random.default_rng([seed, dimensions])
    q, r = np.linalg.qr(rng.standard_normal((num_bits, dimensions)))
    return (q * np.sign(np.diag(r))).T, rng.random(num_bits)


def encode(unit_vectors: np.ndarray, seed: int) -> QuantizedVectors:
    """Quantize a matrix of unit vectors, one vector per row."""
    rotation, dither = _random_rotation(unit_vectors.shape[1], seed)
    rotated = unit_vectors @ rotation
    half_dim = len(dither) // 2
    factor = np.abs(rotated).sum(axis=1) / len(dither) ** 0.5
    step = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
    levels = np.floor(rotated / step[:, None] + _MAX_QUANTIZATION_LEVEL / 2 + dither)
    levels = levels.clip(0, _MAX_QUANTIZATION_LEVEL).astype(np.uint8)
    return QuantizedVectors(
        np.packbits(rotated > 0, axis=1),
        factor.astype(np.float32),
        levels[:, :half_dim] << 4 | levels[:, half_dim:],
        step.astype(np.float32),
    )
