"""Near-duplicate detection: an exact Jaccard similarity join on word shingles, indexed with count-vector R-trees.

Based on Zhang, Li, Wang, Zhang, Xing and Yuan, "An efficient framework for exact set similarity search using tree
structure indexes" (2017). Shingles are hashed into buckets, and each set is represented by its vector of bucket
counts. The overlap of two sets is at most the sum of their element-wise minima. A node's upper corner bounds this
for all vectors below it, so whole subtrees can be pruned, and only the remaining candidate pairs are verified.

A tree over a whole corpus would not fit on one machine and would prune poorly, so ``set_join`` first partitions the
sets into tiles.
"""

import numpy as np

from latecast.llm.arrays import offsets_to_segment_ids
from latecast.llm.set_join import CHUNK_TOKENS, SetJoin
from latecast.llm.words import SPLIT_ON_WHITESPACE, Tokens, split_words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

_COUNT_VECTOR_DIMS = 256
_FANOUT = 16


def build_shingle_join(
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    chunk_tokens: int = CHUNK_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SetJoin:
    """Build a similarity join on word shingles, to be run with ``groups``, ``keep_one_per_group`` or ``links``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words`` words yields
    a single shingle of all its words. A null, empty or blank text has no shingles and never matches.
    """

    def extract_shingles(texts: list[bytes]) -> Tokens:
        return split_words(texts, SPLIT_ON_WHITESPACE).tokens.shingles(shingle_words)

    return SetJoin(
        extract_shingles, CountVectorTree, percent, chunk_tokens, id_col, text_col
    )


class CountVectorTree:
    """A packed R-tree of count vectors. Each node stores its bounding box's upper corner and its minimum set size."""

    def __init__(self, sets: Tokens, sizes: np.ndarray, percent: int):
        flat_indices = offsets_to_segment_ids(sets.offsets) * _COUNT_VECTOR_DIMS + (
            sets.hashes % _COUNT_VECTOR_DIMS
        ).view(np.int64)
        self._points = (
            np.bincount(flat_indices, minlength=len(sizes) * _COUNT_VECTOR_DIMS)
            .astype(np.int32)
            .reshape(-1, _COUNT_VECTOR_DIMS)
        )
        self._sizes, self._percent = sizes, percent
        self._leaves = self._packing_order(np.arange(len(sizes)))
        self._levels = [(self._points[self._leaves], sizes[self._leaves])]
        while len(self._levels[0][1]) > _FANOUT:
            upper_corners, min_sizes = self._levels[0]
            node_starts = np.arange(0, len(min_sizes), _FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(upper_corners, node_starts),
                    np.minimum.reduceat(min_sizes, node_starts),
                ),
            )

    def search(self, query: int) -> np.ndarray:
        """Return the set indices below ``query`` whose overlap upper bound meets the threshold, highest bound first."""
        point = self._points[query]
        size = self._sizes[query]
        nodes = np.zeros(1, np.int64)
        for upper_corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(upper_corners)]
            max_overlaps = np.minimum(upper_corners[nodes], point).sum(axis=1)
            min_unions = size + np.maximum(min_sizes[nodes] - max_overlaps, 0)
            can_match = 100 * max_overlaps >= self._percent * min_unions
            nodes = nodes[can_match]
            max_overlaps = max_overlaps[can_match]
        candidates = self._leaves[nodes[np.argsort(-max_overlaps)]]
        return candidates[candidates < query]

    def _packing_order(self, indices: np.ndarray) -> np.ndarray:
        """Order points so that nearby ones share a node, by splitting the widest dimension at node boundaries."""
        if len(indices) <= _FANOUT:
            return indices
        points = self._points[indices]
        indices = indices[np.argsort(points[:, np.ptp(points, axis=0).argmax()])]
        split = 1 << ((len(indices) - 1).bit_length() - 1)
        return np.concatenate(
            [self._packing_order(indices[:split]), self._packing_order(indices[split:])]
        )
