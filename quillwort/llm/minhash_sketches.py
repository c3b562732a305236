"""b-bit MinHash sketches of word shingles (Li and König, WWW 2010)."""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa

from quillwort.llm.set_joins import as_fraction
from quillwort.llm.shingles import shingle_sets
from quillwort.llm.text_batches import mix64, slices_by_size, start_offsets

# Shingles hashed per chunk, small enough to stay in the CPU cache across all hash functions.
SHINGLE_CACHE_SIZE = 1 << 15


class MinHashScheme:
    """MinHash LSH configuration that converts texts to shingle sets, band keys and signatures.

    Uses the longest bands that ``n_hashes`` allows while a pair exactly at ``threshold`` misses
    every band with probability at most ``miss_rate``. The signature filter's false negative rate
    is at most ``miss_rate / 100``. Both rates drop steeply above the threshold. A signature stores
    ``bits`` bits of each MinHash value.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        n_hashes: int = 512,
        bits: int = 2,
        miss_rate: float = 1e-5,
    ):
        if shingle_words < 1 or not 1 <= bits <= 32 or n_hashes % 64:
            raise ValueError(
                "need a word per shingle, 1 to 32 bits and a multiple of 64 hashes"
            )
        self.shingle_words = shingle_words
        self.n_hashes = n_hashes
        self.bits = bits
        self.threshold = as_fraction(threshold)
        band_sizes = range(1, n_hashes + 1)
        valid_sizes = [
            r for r in band_sizes if (1 - threshold**r) ** (n_hashes // r) <= miss_rate
        ]
        if not valid_sizes:
            raise ValueError(
                f"{n_hashes} hashes cannot hold the miss rate at {threshold}"
            )
        self.band_rows = max(valid_sizes)
        self.n_bands = n_hashes // max(valid_sizes)
        match_prob = 1 - (1 - threshold) * (1 - 2**-bits)
        min_matches = _binomial_quantile(n_hashes, match_prob, miss_rate / 100)
        self.least_estimate = self._corrected(min_matches / n_hashes)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and the concatenated 64-bit shingle hashes."""
        return shingle_sets(texts, self.shingle_words)

    def sketch(
        self, sizes: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the band keys and bit-packed signature of each non-empty set."""
        seeds = np.arange(1, self.n_hashes + 1, dtype=np.uint64)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        elements = (hashes >> 32).astype(np.uint32) | 1
        offsets = start_offsets(sizes)
        minhashes = np.empty((self.n_hashes, len(sizes)), np.uint32)
        for chunk in slices_by_size(sizes, SHINGLE_CACHE_SIZE):
            block = elements[offsets[chunk.start] :][: sizes[chunk].sum()]
            set_starts = start_offsets(sizes[chunk])
            permuted = np.empty_like(block)
            for minima, multiplier in zip(minhashes[:, chunk], multipliers):
                np.minimum.reduceat(
                    np.multiply(block, multiplier, out=permuted), set_starts, out=minima
                )

        # A product's low bits depend on few input bits, so mix the values before truncating them.
        mixed = mix64(np.ascontiguousarray(minhashes.T) + (seeds << 32))
        banded = mixed[:, : self.n_bands * self.band_rows].reshape(
            -1, self.n_bands, self.band_rows
        )
        bit_planes = [
            np.packbits((mixed >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return banded.sum(axis=2).view(np.int64), np.hstack(bit_planes)

    def estimate(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of row pairs from the concatenated signature bytes."""
        bit_planes = np.frombuffer(signatures, np.uint64).reshape(
            -1, self.bits, self.n_hashes // 64
        )
        mismatch_mask = np.bitwise_or.reduce(
            bit_planes[left] ^ bit_planes[right], axis=1
        )
        n_matches = self.n_hashes - np.bitwise_count(mismatch_mask).sum(
            axis=1, dtype=np.int64
        )
        return self._corrected(n_matches / self.n_hashes)

    def _corrected(self, match_rate: float | np.ndarray) -> float | np.ndarray:
        """Correct the match rate for different MinHash values whose low bits collide by chance."""
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)


def _binomial_quantile(trials: int, prob: float, tail_prob: float) -> int:
    """Return the largest ``k`` with ``P(X < k) <= tail_prob`` for a binomial variable ``X``."""
    if prob == 1:
        return trials
    log_pmf = (
        math.log(math.comb(trials, k))
        + k * math.log(prob)
        + (trials - k) * math.log1p(-prob)
        for k in range(trials + 1)
    )
    return sum(cdf <= tail_prob for cdf in accumulate(map(math.exp, log_pmf)))
