"""A bounded-size Bloom filter for pruning non-matching join keys before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB. Exceeding this capacity only raises the false positive rate; the downstream join still matches exactly.
MAX_WORDS = 1 << 22
_WORDS_PER_KEY = 4

# The low bits of a hash select a word, and the six bits at each of these offsets select one bit within that word.
_HASH_BIT_OFFSETS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """Membership test for 64-bit hashes, with no false negatives and few false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_col: str) -> "BloomFilter":
        """Build the filter with a distributed aggregation. At most ``MAX_WORDS`` words are collected to the driver."""
        num_words = min(MAX_WORDS, 1 << (_WORDS_PER_KEY * rows.count()).bit_length())
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        nonzero_words = (
            rows.groupBy(F.expr(f"{hash_col} & {num_words - 1} AS word"))
            .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        words = self.words[hashes.view(np.int64) & (len(self.words) - 1)]
        indices = np.flatnonzero(words)
        for offset in _HASH_BIT_OFFSETS:
            indices = indices[
                (words[indices] >> ((hashes[indices] >> offset) & 63)) & 1 == 1
            ]
        return indices
