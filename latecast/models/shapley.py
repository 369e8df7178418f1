"""Compute exact Shapley values of a tree ensemble for a batch of rows. This module runs on the executors.

Computes the path-dependent values of Lundberg et al., "From local explanations to global understanding
with explainable AI for trees" (2020). Each leaf is a separate cooperative game over the features on its path: a
present feature contributes 1 if the row meets its split conditions and 0 otherwise, and an absent one contributes
its cover ratio (the fraction of training rows that took those branches). The payoff is the product of these factors,
so a feature's Shapley value is the integral of a polynomial (Owen, 1972), for which Gauss-Legendre quadrature is exact.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from latecast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class Leaf(NamedTuple):
    """A tree leaf. A row reaches it if each of ``features`` lies in (``above``, ``up_to``]."""

    value: float
    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray


def expected_value(leaves: Sequence[Leaf]) -> float:
    """Return the base value: the ensemble's output with every feature absent."""
    return float(sum(leaf.value * leaf.shares.prod() for leaf in leaves))


class Explainer:
    """Computes Shapley values for successive batches of rows.

    A leaf's values depend only on a row's decision pattern (which split conditions it meets), so a lookup table of all
    patterns is computed once per leaf and cached, up to a total of ``table_bytes``.
    """

    def __init__(self, leaves: Sequence[Leaf], table_bytes: int = 256 << 20):
        self._leaves, self._tables = leaves, {}
        self._quadrature = np.polynomial.legendre.leggauss(
            max(len(leaf.features) for leaf in leaves) // 2 + 1
        )
        self._spare_bytes = table_bytes

    def shapley_values(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return one value per row and feature. A row's values plus ``expected_value`` sum to the ensemble's output."""
        columns = np.ascontiguousarray(feature_matrix.T)
        values = np.zeros_like(columns)
        for leaf_idx, (leaf, patterns) in enumerate(
            zip(self._leaves, _iter_decision_patterns(self._leaves, columns))
        ):
            table, pattern_indices = self._table(leaf_idx, patterns)
            for feature, values_by_pattern in zip(leaf.features, table):
                values[feature] += values_by_pattern.take(pattern_indices)
        return values.T

    def _table(
        self, leaf_idx: int, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a leaf's lookup table and each row's column index. Small batches compute only the patterns present."""
        leaf = self._leaves[leaf_idx]
        if leaf_idx in self._tables:
            return self._tables[leaf_idx], patterns
        if len(patterns) < 1 << len(leaf.features):
            unique_patterns, pattern_indices = np.unique(patterns, return_inverse=True)
            return (
                _leaf_shapley_values(leaf, unique_patterns, *self._quadrature),
                pattern_indices,
            )
        table = _leaf_shapley_values(
            leaf, np.arange(1 << len(leaf.features)), *self._quadrature
        )
        if table.nbytes <= self._spare_bytes:
            self._tables[leaf_idx], self._spare_bytes = (
                table,
                self._spare_bytes - table.nbytes,
            )
        return table, patterns


def _iter_decision_patterns(
    leaves: Sequence[Leaf], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """For each leaf, yield every row's decision pattern: a bitmask of the split conditions it meets.

    Adjacent leaves share most of their path, so only conditions that differ from the previous leaf are evaluated.
    """
    mask_dtype = np.min_scalar_type(
        (1 << max(len(leaf.features) for leaf in leaves)) - 1
    ).type
    cached_conditions, cached_masks = {}, {}
    for leaf in leaves:
        patterns = np.zeros(columns.shape[1], dtype=mask_dtype)
        for bit, condition in enumerate(
            zip(leaf.features.tolist(), leaf.above.tolist(), leaf.up_to.tolist())
        ):
            if cached_conditions.get(bit) != condition:
                feature, lower, upper = cached_conditions[bit] = condition
                column = columns[feature]
                cached_masks[bit] = ((column > lower) & (column <= upper)).view(
                    np.uint8
                ) * mask_dtype(1 << bit)
            patterns |= cached_masks[bit]
        yield patterns.astype(np.intp)


def _leaf_shapley_values(
    leaf: Leaf, patterns: np.ndarray, nodes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the Shapley value of each of the leaf's features for each decision pattern."""
    cover_ratios = leaf.shares[:, None]
    deltas = ((patterns >> np.arange(len(cover_ratios))[:, None]) & 1) - cover_ratios
    integral = np.zeros_like(deltas)
    for inclusion_prob, weight in zip((nodes + 1) / 2, weights / 2):
        factors = cover_ratios + inclusion_prob * deltas
        integral += weight * factors.prod(axis=0) / factors
    return leaf.value * deltas * integral
