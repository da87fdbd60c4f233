"""Shingle sets and their circulant MinHash (C-MinHash) signatures (Li and Li, 2022).

Shingles are hashed to coordinates of a high-dimensional binary vector. The first permutation shuffles the
coordinates. The second, circularly shifted by k, gives the k-th signature value. All values for one shingle are
therefore a contiguous slice of that permutation, and a signature is the element-wise minimum of those slices.
"""

import math

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from linkrank.llm.batches import mix64

DIMENSION_BITS = 21

_SHINGLES_PER_STEP = 1024

# Base of the polynomial hash that combines several values into one. Any odd number works.
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles of ``n_words`` words.

    A shorter, non-empty text forms a single shingle. Words are split on ASCII whitespace, and A-Z are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(n_words, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(1, width):
        hashes = hashes * _BASE + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(mix64(hashes))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def required_num_bands(threshold: float, band_rows: int, miss_rate: float) -> int:
    """Return the number of bands needed to miss a pair at ``threshold`` with probability at most ``miss_rate``."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_rows)))
    )


def generate_permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the two random coordinate permutations used by ``CirculantMinHash``."""
    rng = np.random.default_rng(seed)
    coordinates = np.arange(1 << DIMENSION_BITS, dtype=np.uint32)
    return rng.permutation(coordinates), rng.permutation(coordinates)


class CirculantMinHash:
    """Computes MinHash signatures of length ``n_bands * band_rows`` from two permutations."""

    def __init__(
        self, initial: np.ndarray, circulant: np.ndarray, n_bands: int, band_rows: int
    ):
        n_hashes = n_bands * band_rows
        self._initial = initial
        self._slices = sliding_window_view(
            np.concatenate([circulant, circulant[: n_hashes - 1]]), n_hashes
        )
        self._factors = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).reshape(
                n_bands, band_rows
            )
            | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty shingle set.

        The fraction of positions at which two signatures match estimates the Jaccard similarity of their sets.
        """
        coordinates = self._initial[shingles >> (64 - DIMENSION_BITS)]
        batch_starts = range(0, len(coordinates), _SHINGLES_PER_STEP)
        return np.min(
            [
                self._slices[coordinates[start : start + _SHINGLES_PER_STEP]].min(
                    axis=0
                )
                for start in batch_starts
            ],
            axis=0,
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket ID for each band of the signature."""
        bands = self.signature(shingles).reshape(self._factors.shape) + 1
        return (bands * self._factors).sum(axis=1).view(np.int64)
