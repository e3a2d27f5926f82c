"""Shingle sets, MinHash signatures and odd sketches for Jaccard similarity estimation.

An odd sketch flips one bit per signature value (Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches", 2014). Shared values cancel in the XOR of two sketches, so all bits are used to count
the few that differ. For similar sets, this is far more precise than a MinHash signature of the same size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and sketching parameters for MinHash locality-sensitive hashing (LSH).

    A pair exactly at the threshold shares no band with probability below ``miss``, and is filtered out only if its
    estimate is ``deviations`` standard deviations too low. Both false negative rates drop quickly as similarity rises.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    samples: int = 256
    sketch_bits: int = 1024
    miss: float = 1e-6
    deviations: float = 5.5

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Too few words for a shingle still form one."""
        words = split_words(texts)
        # Zero-pad each text so that shingles do not cross text boundaries.
        offsets = lengths_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        shingles = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            shingles = (shingles ^ (shingles >> np.uint64(29))) * GOLDEN_GAMMA + padded[
                shift : shift + len(shingles)
            ]
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(offsets.tolist(), counts.tolist())
        )
        return [hashes[mark_run_starts(hashes)] for hashes in sorted_shingles]

    def sample(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each non-empty set, using ``samples`` permutations."""
        elements = (mix64(np.concatenate(shingle_sets)) >> np.uint64(32)).astype(
            np.uint32
        )
        starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        factors = mix64(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(elements)
        min_hashes = [
            np.minimum.reduceat(np.multiply(elements, factor, out=permuted), starts)
            for factor in factors
        ]
        return mix64(
            np.stack(min_hashes, axis=1)
            + (np.arange(self.samples, dtype=np.uint64) << np.uint64(32))
        )

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and width, using the widest bands that the signature length allows."""
        for width in range(self.samples, 0, -1):
            collision_prob = (self.threshold_percent / 100) ** width
            n_bands = (
                math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
                if 1e-9 < collision_prob < 1
                else 1
            )
            if collision_prob > 1e-9 and n_bands * width <= self.samples:
                return n_bands, width
        raise ValueError("too few samples for so low a threshold")

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket key."""
        n_bands, width = self.banding()
        return (
            signatures[:, : n_bands * width]
            .reshape(len(signatures), n_bands, width)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compress each signature into a parity bitmap, packed as 64-bit words."""
        bits = signatures % np.uint64(self.sketch_bits)
        sketches = np.zeros((len(signatures), -(-self.sketch_bits // 64)), np.uint64)
        np.bitwise_xor.at(
            sketches,
            (np.arange(len(signatures))[:, None], bits // 64),
            np.uint64(1) << bits % 64,
        )
        return sketches

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from pairs of odd sketches."""
        set_bit_ratio = np.bitwise_count(left ^ right).sum(axis=-1) / self.sketch_bits
        symmetric_diff_size = (
            -self.sketch_bits / 2 * np.log(np.maximum(1 - 2 * set_bit_ratio, 1e-9))
        )
        return 1 - symmetric_diff_size / (2 * self.samples)

    def lowest_estimate(self) -> float:
        """Return the minimum estimated similarity that qualifies a pair for exact comparison."""
        threshold = self.threshold_percent / 100
        load = 8 * self.samples * (1 - threshold) / self.sketch_bits
        sketch_variance = (
            self.sketch_bits / 4 * (math.expm1(load) - load) / (2 * self.samples) ** 2
        )
        return threshold - self.deviations * math.sqrt(
            threshold * (1 - threshold) / self.samples + sketch_variance
        )

    def are_similar(
        self, query: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Check which candidate sets meet the Jaccard threshold with ``query``, using exact integer arithmetic."""
        sizes = np.array([len(candidate) for candidate in candidates])
        elements = np.concatenate(candidates)
        in_query = (
            query[np.minimum(np.searchsorted(query, elements), len(query) - 1)]
            == elements
        )
        intersection_sizes = np.add.reduceat(
            in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.threshold_percent * (
            len(query) + sizes - intersection_sizes
        )
