"""Tokenize, hash and shingle a batch of texts without allocating a string per word or shingle."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from latecast.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_true_runs,
)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = ord(" ")
    return bytes(table)


# Translation tables for splitting on ASCII whitespace or on any non-alphanumeric ASCII character.
SPLIT_ON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_ON_PUNCTUATION = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


@dataclass(frozen=True)
class Tokens:
    """Hashed tokens for a batch of texts. The tokens of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def distinct(self) -> "Tokens":
        """Return each text's token hashes, deduplicated and sorted in ascending order."""
        hashes = self.hashes.copy()
        for segment in np.split(hashes, self.offsets[1:-1]):
            segment.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[self.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Tokens(
            hashes[unique_indices], np.searchsorted(unique_indices, self.offsets)
        )

    def shingles(self, size: int) -> "Tokens":
        """Hash each sliding window of ``size`` tokens, in order. A shorter, non-empty text produces one shingle."""
        token_counts = np.diff(self.offsets)
        padding = size - 1
        padded = np.zeros(
            len(self.hashes) + padding * (len(token_counts) + 1), np.uint64
        )
        padded[
            np.arange(len(self.hashes)) + padding * offsets_to_segment_ids(self.offsets)
        ] = self.hashes
        window_hashes = padded[: len(padded) - padding].copy()
        for shift in range(1, size):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded[shift : shift + len(window_hashes)]
        shingle_counts = np.maximum(token_counts - padding, np.minimum(token_counts, 1))
        shingle_starts = concat_ranges(
            self.offsets[:-1] + padding * np.arange(len(token_counts)), shingle_counts
        )
        return Tokens(
            mix64(window_hashes[shingle_starts]), lengths_to_offsets(shingle_counts)
        )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as spans of the concatenated, normalized bytes and as hashed tokens."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    tokens: Tokens


def split_words(texts: list[bytes], translation_table: bytes) -> Words:
    """Split texts into lowercase words using ``SPLIT_ON_WHITESPACE`` or ``SPLIT_ON_PUNCTUATION``."""
    data = b" ".join(texts).translate(translation_table)
    starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != ord(" "))
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(data, starts, ends, Tokens(hash_spans(data, starts, ends), offsets))
