"""A Bloom filter stored as a size-bounded table, used to prune rows that cannot match before a join.

The filter is blocked: all bits for a key are in one 64-bit word (Putze et al., 2007). Building it therefore takes
one aggregation and probing it one broadcast join, both using built-in functions. There are no false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.plans.scratch import Stored, store

# A 64-bit word plus its 64-bit index.
BYTES_PER_WORD = 16

# The false positive rate is about 2% at the target load and 50% at the maximum, where filtering no longer pays off.
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 6, 44

_MAX_BITS_PER_KEY = 5


def _word_index(n_words: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(n_words))


def _bit_mask(n_bits: int) -> Column:
    bits = (
        F.expr(f"shiftleft(1L, int(xxhash64(key, {seed}) & 63))")
        for seed in range(n_bits)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over a table's ``key`` column. Each key sets ``n_bits`` bits in one of ``n_words`` words."""

    words: DataFrame
    n_words: int
    n_bits: int

    @classmethod
    def of(cls, table: Stored, max_bytes: int) -> BloomFilter | None:
        """Build a filter of at most ``max_bytes``, or return None if the table is empty or has too many keys to fit."""
        n_words = min(
            math.ceil(table.rows / KEYS_PER_WORD), max_bytes // BYTES_PER_WORD
        )
        if not 0 < table.rows <= n_words * MAX_KEYS_PER_WORD:
            return None
        n_bits = min(round(math.log(2) * 64 * n_words / table.rows), _MAX_BITS_PER_KEY)
        words = table.df.groupBy(_word_index(n_words).alias("word")).agg(
            F.bit_or(_bit_mask(n_bits)).alias("bits")
        )
        return cls(store(words).df, n_words, n_bits)

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` may be in the table and rows whose key definitely is not."""
        probed = df.join(
            F.broadcast(self.words), F.col("word") == _word_index(self.n_words), "left"
        )
        missing_bits = _bit_mask(self.n_bits).bitwiseAND(
            F.bitwise_not(F.coalesce("bits", F.lit(0)))
        )
        return tuple(
            probed.filter(condition).drop("word", "bits")
            for condition in (missing_bits == 0, missing_bits != 0)
        )
