"""Fixed-depth decision trees, flattened into arrays for vectorized batch prediction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored as arrays, one row per tree. Node ``i`` has left child ``2i + 1`` and right child ``2i + 2``.

    Values above the threshold go right. An unsplit node has an infinite threshold, so its rows reach its leftmost leaf.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int) -> TreeEnsemble:
        internal_shape = (n_trees, 2**depth - 1)
        return cls(
            np.zeros(internal_shape, np.intp),
            np.full(internal_shape, np.inf),
            np.zeros((n_trees, 2**depth)),
        )

    @property
    def depth(self) -> int:
        return self.features.shape[1].bit_length()

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each row of the feature matrix."""
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        scores = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(rows), np.intp)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (flat_values[row_offsets + features[node]] > thresholds[node])
                )
            scores += leaves[node - len(features)]
        return scores
