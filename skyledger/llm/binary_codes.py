"""Binary quantization of unit vectors for unbiased inner product estimation.

A code stores the sign bits of a randomly rotated vector. Its correction *factor* is the inner product of the vector
with the quantized unit vector those bits represent (Gao and Long, "RaBitQ", 2024). Dividing the quantized vector by
the factor gives the original plus an orthogonal, zero-mean error. Each vector is encoded under two independent
rotations, so the inner product of one vector's first estimate with another's second is also unbiased, and the two
can be compared without either original vector.
"""

import math

import numpy as np

MIN_BITS = 256


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, avoiding overflow. Rows must be finite and non-zero."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Quantizer:
    """A binary quantizer with two random rotations. Low-dimensional vectors are zero-padded to improve precision."""

    def __init__(self, dimension: int, seed: int = 0):
        self.dimension = dimension
        self.bits = max(MIN_BITS, 8 * math.ceil(dimension / 8))
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((2, self.bits, dimension))
        )
        self.rotations = (
            q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's two binary codes concatenated in one row, and its two correction factors."""
        rotated = (
            unit_vectors.astype(np.float32)
            @ self.rotations.reshape(-1, self.dimension).T
        )
        return rotated > 0, np.abs(rotated).reshape(-1, 2, self.bits).sum(
            axis=2
        ) / np.float32(math.sqrt(self.bits))

    def restore(
        self, codes: np.ndarray, factors: np.ndarray, rotation_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the codes of one rotation (0 or 1) into unbiased estimates and their per-direction variances."""
        signs = codes[
            :, rotation_index * self.bits : (rotation_index + 1) * self.bits
        ] - np.float32(0.5)
        factor = factors[:, rotation_index]
        estimates = (
            signs
            @ self.rotations[rotation_index]
            * (2 / math.sqrt(self.bits) / factor)[:, None]
        )
        return estimates, np.maximum(1 / factor**2 - 1, 0) / (self.bits - 1)

    def deviation(
        self, variance_a: np.ndarray, variance_b: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the standard deviation of an inner product estimate, given both variances and the true cosine."""
        return np.sqrt(
            (variance_a + variance_b) * (1 - cosine**2)
            + variance_a * variance_b * self.dimension
        )


def tables_needed(key_bits: int, threshold: float, max_miss_rate: float) -> int:
    """Return the number of LSH tables needed when each is keyed on ``key_bits`` randomly sampled code bits.

    A pair with cosine similarity ``threshold`` collides in no table with probability at most ``max_miss_rate``.
    """
    bits = 2 * MIN_BITS
    flip_prob = math.acos(threshold) / math.pi
    hamming_pmf = np.array(
        [
            math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
            for n in range(bits + 1)
        ]
    )
    miss_probs = 1 - (1 - np.arange(bits + 1) / bits) ** key_bits
    num_tables = 1
    while hamming_pmf @ miss_probs**num_tables > max_miss_rate:
        num_tables += 1
    return num_tables
