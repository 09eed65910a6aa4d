"""Quality classifier: histogram-based gradient-boosted trees over text statistics.

The trees are trained on a bounded sample of labelled rows, then score every document in Arrow batches. Scores
depend only on the text.

Null texts are scored as empty, and long texts are not truncated. Rows are scored independently, including
duplicates and null ids. Null or conflicting labels are excluded from training, and with no labels every score
is 0.5. Empty input produces empty output. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.corpus import bounded_sample, get_valid_labels
from latewatch.llm.quality_rules import rule_features
from latewatch.llm.text_statistics import unpack_counts, compute_document_statistics
from latewatch.llm.trees import TreeEnsemble


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. ``max_rows`` caps the labelled rows held in memory during training."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 128
    l2: float = 1.0
    min_rows_per_leaf: int = 3
    max_rows: int = 200_000
    seed: int = 42


@dataclass(frozen=True)
class QualityClassifier:
    """A boosted tree model. The log-odds of high quality are the ``prior`` plus each tree's leaf value."""

    prior: float
    trees: TreeEnsemble

    def score(self, statistics: Column) -> Column:
        """Return the predicted probability of label 1 for a text with these statistics."""

        @F.arrow_udf("double")
        def score(statistics: pa.Array) -> pa.Array:
            return pa.array(self.chances(features(unpack_counts(statistics))))

        return score(statistics)

    def chances(self, feature_matrix: np.ndarray) -> np.ndarray:
        return _sigmoid(self.prior + self.trees.total(feature_matrix))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train on the 0/1 column ``label_col`` of ``labels``, and return each row's ``doc_id`` and ``score``."""
    doc_stats = compute_document_statistics(docs)
    classifier = fit_quality_classifier(doc_stats, labels, label_col, boosting)
    return doc_stats.select(
        "doc_id", classifier.score(F.col("statistics")).alias("score")
    )


def fit_quality_classifier(
    doc_stats: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityClassifier:
    labelled = doc_stats.join(get_valid_labels(labels, label_col), "doc_id")
    sample = bounded_sample(labelled, boosting.max_rows, boosting.seed).toArrow()
    return fit_boosted_trees(
        features(unpack_counts(sample["statistics"])),
        sample["label"].to_numpy(),
        boosting,
    )


def features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix: the quality rule ratios, word count, line count and words per line."""
    words_per_line = counts["n_words"] / np.maximum(counts["n_lines"], 1)
    return np.column_stack(
        (rule_features(counts), counts["n_words"], counts["n_lines"], words_per_line)
    )


def fit_boosted_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, boosting: BoostingConfig
) -> QualityClassifier:
    """Fit gradient-boosted trees with logistic loss, growing each tree level by level."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    trees = TreeEnsemble.unsplit(boosting.n_trees, boosting.depth)
    if not len(labels):
        return QualityClassifier(prior, trees)
    edges = np.array(
        [_bin_edges(values, boosting.n_bins) for values in feature_matrix.T]
    )
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, feature_matrix.T)
        ]
    )
    log_odds = np.full(len(labels), prior)
    row_indices = np.arange(len(labels))
    for tree in range(boosting.n_trees):
        probabilities = _sigmoid(log_odds)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(boosting.depth):
            feature, split_bin = _best_splits(
                bins, nodes, n_nodes, gradients, hessians, boosting
            )
            trees.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            trees.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (bins[feature[nodes], row_indices] > split_bin[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, 2**boosting.depth)
            for weights in (gradients, hessians)
        )
        trees.leaves[tree] = (
            boosting.learning_rate * grad_sum / (hess_sum + boosting.l2)
        )
        log_odds += trees.leaves[tree, nodes]
    return QualityClassifier(prior, trees)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next distinct value. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    indices = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, n_bins), method="lower")
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    boosting: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and its left child's last bin. If there is no gain, all bins go left."""
    n_bins = boosting.n_bins
    flat_indices = nodes * n_bins + bins

    def sum_left_and_total(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(idx, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for idx in flat_indices
        ]
        left_sums = np.stack(histograms, axis=1).cumsum(axis=2)
        return left_sums, left_sums[:, :, -1:]

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + boosting.l2)

    (g_left, g), (h_left, h), (n_left, n) = map(
        sum_left_and_total, (gradients, hessians, None)
    )
    gains = (
        score_leaf(g_left, h_left)
        + score_leaf(g - g_left, h - h_left)
        - score_leaf(g, h)
    )
    gains = np.where(
        np.minimum(n_left, n - n_left) >= boosting.min_rows_per_leaf, gains, 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, n_bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
