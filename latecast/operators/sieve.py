"""Bloom filter that identifies non-matching rows before a join, so they need not be shuffled.

The filter is stored as a DataFrame: each key sets three bits in one of a fixed number of words, so it can be broadcast
regardless of the number of keys. There are no false negatives, but the false positive rate grows as the filter
saturates, so it must be followed by the exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About a million 8-byte words. With ten million keys, the false positive rate is about 5%.
_WORD_BITS = 20
_BIT_OFFSETS = (26, 32, 38)


def _word(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - _WORD_BITS)


def _bits(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``keys_df`` and definite non-matches.

    Matching rows must have the same 64-bit ``key_hash``.
    """
    word_index = _word(key_hash)
    bit_mask = _bits(key_hash)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = rows.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose string join key ``key`` appears in ``keys_df``, plus a few false positives."""
    return split_by_bloom_filter(rows, keys_df, F.xxhash64(F.col(key).cast("string")))[
        0
    ]
