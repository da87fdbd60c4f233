"""Sharded minimal perfect hash over 128-bit line hashes, and the value arrays it indexes.

Uses the BBHash construction, a cascade of bit arrays (Limasset et al., 2017). Each level hashes the remaining keys:
a key with no collision sets its bit, and colliding keys move to the next level. A key's slot is its rank, the number
of set bits before its own. This takes just over three bits per key, and the keys themselves are not stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from linkrank.llm.batches import mix64

SHARD_FIELDS = "level_bits array<bigint>, bits binary, fingerprints binary, counts binary, owners binary"

# Fingerprint (8), document count (4), owner doc_id (8), and the bit arrays with their rank index (1).
BYTES_PER_LINE = 8 + 4 + 8 + 1

_BITS_PER_KEY = 2
_MAX_COUNT = 2**32 - 1


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_bits: np.ndarray | int
) -> np.ndarray:
    hashes = mix64(high.view(np.uint64) + mix64(low.view(np.uint64) + np.uint64(level)))
    return (hashes >> 1).astype(np.int64) % n_bits


def build_shard(
    high: np.ndarray, low: np.ndarray, counts: np.ndarray, owner_ids: np.ndarray
) -> dict:
    """Build the ``SHARD_FIELDS`` for distinct keys, given as 64-bit halves. The low half is the fingerprint."""
    levels = []
    keys_by_level = []
    remaining = np.arange(len(high))
    while len(remaining):
        n_bits = 64 * (_BITS_PER_KEY * len(remaining) // 64 + 1)
        positions = _bit_positions(high[remaining], low[remaining], len(levels), n_bits)
        levels.append(np.bincount(positions, minlength=n_bits) == 1)
        is_unique = levels[-1][positions]
        keys_by_level.append(remaining[is_unique][np.argsort(positions[is_unique])])
        remaining = remaining[~is_unique]
    slot_order = np.concatenate(keys_by_level)
    return {
        "level_bits": [len(level) for level in levels],
        "bits": np.packbits(np.concatenate(levels), bitorder="little").tobytes(),
        "fingerprints": low[slot_order].astype("<i8").tobytes(),
        "counts": np.minimum(counts[slot_order], _MAX_COUNT).astype("<u4").tobytes(),
        "owners": owner_ids[slot_order].astype("<i8").tobytes(),
    }


class LineArrays(NamedTuple):
    """Shards concatenated into flat arrays, so that one vectorized lookup covers all of them."""

    level_bits: np.ndarray
    level_starts: np.ndarray
    words: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def load(cls, shards: Sequence[dict | None]) -> "LineArrays":
        """Deserialize shards, indexing them by position in the sequence. None represents an empty shard."""
        level_sizes = [shard["level_bits"] if shard else [] for shard in shards]
        depth = max(map(len, level_sizes))
        level_bits = np.array(
            [sizes + [0] * (depth - len(sizes)) for sizes in level_sizes], np.int64
        )

        def concat_field(field: str, dtype: str) -> np.ndarray:
            return np.frombuffer(
                b"".join(shard[field] for shard in shards if shard), dtype
            )

        words = concat_field("bits", "<u8")
        return cls(
            level_bits,
            np.cumsum(level_bits).reshape(level_bits.shape) - level_bits,
            words,
            np.cumsum(np.bitwise_count(words), dtype=np.int64)
            - np.bitwise_count(words),
            concat_field("fingerprints", "<i8"),
            concat_field("counts", "<u4"),
            concat_field("owners", "<i8"),
        )

    def slots(
        self, shard_ids: np.ndarray, high: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        """Return each key's slot, or -1 if no level has its bit set or the fingerprint does not match."""
        slots = np.full(len(high), -1)
        remaining = np.arange(len(high))
        for level in range(self.level_bits.shape[1]):
            remaining = remaining[self.level_bits[shard_ids[remaining], level] > 0]
            positions = _bit_positions(
                high[remaining],
                low[remaining],
                level,
                self.level_bits[shard_ids[remaining], level],
            )
            word_idx, bit_idx = np.divmod(
                self.level_starts[shard_ids[remaining], level] + positions, 64
            )
            prefix_bits = self.words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            candidate_slots = (
                self.ranks[word_idx[is_set]] + np.bitwise_count(prefix_bits[is_set]) - 1
            )
            slots[remaining[is_set]] = np.where(
                self.fingerprints[candidate_slots] == low[remaining[is_set]],
                candidate_slots,
                -1,
            )
            remaining = remaining[~is_set]
        return slots
