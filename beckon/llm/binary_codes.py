"""Binary quantisation of randomly rotated unit vectors, with unbiased inner product estimates (Gao and Long, 2024)."""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors of dimension ``width`` as their sign bits after a fixed random rotation."""

    width: int
    seed: int = 0

    @property
    def bits(self) -> int:
        """The code length in bits. Vectors are zero-padded to a multiple of 64 dimensions before rotation."""
        return 64 * math.ceil(self.width / 64)

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (
            unit_vectors @ _random_rotation(self.bits, self.seed)[: self.width]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's code, packed into 64-bit words, and its correction factor.

        The correction factor is the cosine similarity between the rotated vector and its code.
        """
        rotated = self.rotate(unit_vectors)
        codes = np.packbits(rotated > 0, axis=1).view(np.int64)
        return codes, np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Return unbiased inner product estimates between encoded vectors (rows) and rotated vectors (columns)."""
        signs = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        return (signs / (factors[:, None] * math.sqrt(self.bits))) @ rotated.T

    def error_bound(
        self, factors: np.ndarray, cosine: float, confidence: float
    ) -> np.ndarray:
        """Bound the underestimation error for each encoded vector, given a true similarity of ``cosine``.

        The error is a known multiple of one coordinate of a random unit vector. It exceeds the bound with
        probability below exp(-confidence**2 / 2), and never once ``confidence`` reaches sqrt(bits - 1).
        """
        coordinate_bound = min(1.0, confidence / math.sqrt(self.bits - 1))
        return (
            np.sqrt(np.maximum(1 - factors**2, 0) * (1 - cosine**2))
            / factors
            * coordinate_bound
        )


@lru_cache(maxsize=4)
def _random_rotation(size: int, seed: int) -> np.ndarray:
    """Sample a uniformly random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))
