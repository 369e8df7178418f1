"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Based on Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of string collections"
(2013), and Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings"
(2016). The strings are right-aligned and processed from right to left. Step j inserts every string's suffix of length
j among the sorted shorter suffixes, at a position found by counting symbols rather than by comparing strings.
Each step rewrites the arrays in one sequential pass, so the method suits many short strings.
"""

from dataclasses import dataclass

import numpy as np

from latecast.llm.arrays import lengths_to_offsets

TERMINATOR = 0


@dataclass(frozen=True)
class CollectionIndex:
    """Generalized suffix array, BWT and LCP array of a string collection. Equal suffixes are ordered by string index.

    ``suffixes`` holds each suffix's position in the concatenated strings, ``bwt`` its preceding byte plus one (or
    ``TERMINATOR`` at the start of a string), and ``lcp`` the length of its common prefix with the previous suffix.
    """

    suffixes: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray


def build_index(strings: list[bytes]) -> CollectionIndex:
    """Index a string collection. Empty suffixes sort first, one per string; common prefixes stop at string ends."""
    lengths = np.array([len(string) for string in strings], np.int64)
    ends = lengths_to_offsets(lengths)[1:]
    preceding_symbols = np.frombuffer(b"".join([b" ", *strings]), np.uint8) + np.uint16(
        1
    )
    bwt = np.where(lengths > 0, preceding_symbols[ends], TERMINATOR)
    lcp = np.zeros(len(strings), np.min_scalar_type(lengths.max(initial=0) + 1))
    preceding_symbols[ends - lengths] = TERMINATOR

    ranker = _SymbolRanker(len(strings) + lengths.sum())
    row_to_position = np.empty(len(strings) + lengths.sum(), np.int64)
    inserted_rows = np.arange(len(strings))
    positions = ends
    for suffix_length in range(lengths.max(initial=0)):
        # LF mapping: a suffix extended by its preceding symbol is ranked by that symbol, then by its current rank.
        ranks, neighbour_rows = ranker.rank(
            bwt, inserted_rows, terminators=np.count_nonzero(lengths <= suffix_length)
        )
        lcp_with_prev, lcp_with_next = _compute_extended_lcp(bwt, lcp, neighbour_rows)
        row_to_position[inserted_rows] = positions
        inserted_rows = len(strings) + ranks
        positions = row_to_position[neighbour_rows[1]] - 1

        is_existing = np.ones(len(bwt) + len(inserted_rows), bool)
        is_existing[inserted_rows] = False
        bwt = _merge_insertions(
            bwt, is_existing, preceding_symbols[positions], inserted_rows
        )
        lcp = _merge_insertions(lcp, is_existing, lcp_with_prev, inserted_rows)
        has_next = inserted_rows + 1 < len(lcp)
        lcp[inserted_rows[has_next] + 1] = lcp_with_next[has_next]
    return CollectionIndex(_recover_suffix_array(bwt, ends), bwt, lcp)


class _SymbolRanker:
    """Ranks BWT rows by symbol, then by row index.

    Symbol, row index and a flag bit are packed into one integer key, since sort is several times faster than argsort.
    """

    def __init__(self, size: int):
        self._shift = int(size).bit_length() + 1
        self._rows = 2 * np.arange(size, dtype=np.min_scalar_type(257 << self._shift))

    def rank(
        self, bwt: np.ndarray, wanted: np.ndarray, terminators: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank the ``wanted`` rows among the non-terminator rows.

        Return the ranks in ascending order, and the rows before, at and after each rank.
        """
        keys = np.left_shift(bwt, self._shift, dtype=self._rows.dtype)
        keys |= self._rows[: len(keys)]
        keys[wanted] |= 1
        keys.sort()
        keys = keys[terminators:]
        ranks = np.flatnonzero((keys.astype(np.uint8) & 1).view(bool))
        neighbour_keys = keys.take(np.add.outer((-1, 0, 1), ranks), mode="clip")
        return ranks, (neighbour_keys.astype(np.int64) & ((1 << self._shift) - 1)) >> 1


def _compute_extended_lcp(
    bwt: np.ndarray, lcp: np.ndarray, neighbour_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the LCP of each extended suffix with its new predecessor and successor.

    Those neighbours extend the nearest suffixes above and below that have the same preceding symbol. The LCP is one
    for that symbol plus the minimum LCP over the rows in between, or zero if there is no such suffix.
    """
    prev_rows, rows, next_rows = neighbour_rows
    min_lcp = np.minimum.reduceat(np.append(lcp[1:], lcp[:1]), neighbour_rows.T.ravel())
    return (
        np.where(
            (prev_rows < rows) & (bwt[prev_rows] == bwt[rows]), min_lcp[0::3] + 1, 0
        ),
        np.where(
            (rows < next_rows) & (bwt[next_rows] == bwt[rows]), min_lcp[1::3] + 1, 0
        ),
    )


def _recover_suffix_array(bwt: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover the suffix array from a complete BWT by following the LF mapping backward from each string's end."""
    non_terminator_rows = np.argsort(bwt, kind="stable")[len(ends) :]
    lf_mapping = np.empty(len(bwt), np.int64)
    suffixes = np.empty(len(bwt), np.int64)
    lf_mapping[non_terminator_rows] = np.arange(len(ends), len(bwt))
    rows, positions = np.arange(len(ends)), ends
    while len(rows):
        suffixes[rows] = positions
        is_active = bwt[rows] != TERMINATOR
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
    return suffixes


def _merge_insertions(
    existing: np.ndarray,
    is_existing: np.ndarray,
    new_values: np.ndarray,
    new_rows: np.ndarray,
) -> np.ndarray:
    merged = np.empty(len(is_existing), existing.dtype)
    merged[is_existing] = existing
    merged[new_rows] = new_values
    return merged
