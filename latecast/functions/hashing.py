"""Deterministic pseudo-random values derived from a row's key, stable across task retries and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def key_hash(key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform 64-bit hash of the key columns. Different salts give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def key_fraction(
    key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash the key columns to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(key_hash(key_cols, salt, seed), 11) / float(2**53)
