"""Exact Jaccard verification within a single bounded-size cell of candidates.

Only connected components are needed, so sets that are already connected are never compared, and n sets produce
fewer than n edges. Most other pairs are pruned by a bitmap filter (Sandes et al., 2020): each shingle toggles one bit
of its set's short bitmap, and the Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

_BITS_PER_SHINGLE = 4


def _parity_bitmaps(shingle_sets: Sequence[np.ndarray], mean_size: float) -> np.ndarray:
    n_bits = 64 * (int(_BITS_PER_SHINGLE * mean_size) // 64 + 1)
    bit_counts = (
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
        for shingles in shingle_sets
    )
    return np.array([np.packbits(counts & 1) for counts in bit_counts]).view(np.uint64)


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    intersection_size = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    return len(left) + len(right) - 2 * intersection_size


def merge_similar(
    shingle_sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum label of each set's connected component.

    Two sets are connected if they have the same label or a Jaccard similarity of at least ``threshold``.
    """
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = _parity_bitmaps(shingle_sets, sizes.mean())
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    for i in range(1, len(shingle_sets)):
        unconnected = np.flatnonzero(labels[:i] != labels[i])
        max_diff = (
            (sizes[:i] + sizes[i])
            * max_diff_ratio.numerator
            // max_diff_ratio.denominator
        )
        hamming_distances = np.bitwise_count(bitmaps[unconnected] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = (
            np.maximum(hamming_distances, np.abs(sizes[unconnected] - sizes[i]))
            <= max_diff[unconnected]
        )
        candidates = unconnected[is_candidate][
            np.argsort(hamming_distances[is_candidate])
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if (
                _symmetric_difference_size(shingle_sets[i], shingle_sets[j])
                <= max_diff[j]
            ):
                min_label, max_label = sorted(labels[[i, j]])
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    return labels
