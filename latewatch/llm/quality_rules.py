"""Quality filtering: two fixed base rules, plus an isolation forest for low-quality text that no single rule catches.

Random splits on the rule features isolate outliers sooner than typical documents, so a short average path length
indicates an anomaly. The forest is unsupervised. Labels are used only to calibrate the rejection threshold.

Null and empty texts have no words and fail the base rules. Long texts are not truncated, and length alone never
makes a text anomalous. Rows are evaluated independently, including duplicates and null ids. Empty input produces
empty output. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.corpus import bounded_sample, get_valid_labels, text_column
from latewatch.llm.text_statistics import (
    unpack_counts,
    compute_document_statistics,
    text_statistics,
)
from latewatch.llm.trees import TreeEnsemble

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Roughly the score of a document whose paths are 25% shorter than the median. The median document scores 0.5.
UNCALIBRATED_THRESHOLD = 0.6

_MAX_MEAN_WORD_LENGTH = 20
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest and its maximum accepted score. Leaves hold path lengths normalised by the median total."""

    forest: TreeEnsemble
    threshold: float

    def verdict(self, statistics: Column) -> Column:
        """Return a struct of ``base_failed``, ``kept`` and ``anomaly_score`` (close to 1 for extreme outliers)."""

        @F.arrow_udf("base_failed boolean, kept boolean, anomaly_score double")
        def evaluate_batch(statistics: pa.Array) -> pa.Array:
            counts = unpack_counts(statistics)
            base_failed = fails_base_rules(counts)
            scores = 2 ** -self.forest.total(rule_features(counts))
            is_kept = ~base_failed & (scores <= self.threshold)
            return pa.StructArray.from_arrays(
                [base_failed, is_kept, scores], ["base_failed", "kept", "anomaly_score"]
            )

        return evaluate_batch(statistics)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame | None = None, **fit_kwargs
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics and verdict. Forwards ``fit_kwargs`` to ``fit_quality_rules``."""
    doc_stats = compute_document_statistics(docs)
    verdict = fit_quality_rules(doc_stats, labels, **fit_kwargs).verdict(
        F.col("statistics")
    )
    return doc_stats.withColumn("verdict", verdict).select(
        "doc_id", "statistics.*", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame | None = None, **fit_kwargs
) -> DataFrame:
    """Return the rows of ``docs`` that pass the quality rules, preserving all columns.

    The filter recomputes the text statistics, which is cheaper than shuffling the texts for a join.
    """
    rules = fit_quality_rules(compute_document_statistics(docs), labels, **fit_kwargs)
    return docs.filter(rules.verdict(text_statistics(text_column(docs)))["kept"])


def fit_quality_rules(
    doc_stats: DataFrame,
    labels: DataFrame | None = None,
    n_trees: int = 200,
    rows_per_tree: int = 256,
    false_reject_cost: float = 3.0,
    seed: int = 42,
) -> QualityRules:
    """Fit the isolation forest on the rows of ``doc_stats`` that pass the base rules, and calibrate its threshold.

    As in a standard isolation forest, each tree uses a uniform sample of ``rows_per_tree`` rows. The threshold
    minimises the loss over all rows with a ``quality`` in ``labels``, where accepting a bad row costs 1 and
    rejecting a good row costs ``false_reject_cost``.
    """
    passing = doc_stats.filter(~fails_base_rules(F.col("statistics")))
    sample = bounded_sample(passing, n_trees * rows_per_tree, seed).toArrow()
    forest = fit_isolation_forest(
        rule_features(unpack_counts(sample["statistics"])), n_trees, rows_per_tree, seed
    )
    rules = QualityRules(forest, UNCALIBRATED_THRESHOLD)
    if labels is None:
        return rules
    score_bin = F.ceil(
        rules.verdict(F.col("statistics"))["anomaly_score"] * _SCORE_STEPS
    ).alias("step")
    labelled = passing.join(get_valid_labels(labels, "quality"), "doc_id").select(
        "label", score_bin
    )
    histogram = np.zeros((2, _SCORE_STEPS + 1))
    for label, bin_index, n_rows in labelled.groupBy("label", "step").count().collect():
        histogram[label, bin_index] = n_rows
    return QualityRules(forest, calibrate_threshold(*histogram, false_reject_cost))


def fails_base_rules(counts: Mapping[str, np.ndarray] | Column) -> np.ndarray | Column:
    """Flag texts that are too short or too repetitive. Accepts either count arrays or a struct column."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def rule_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build the isolation forest's feature matrix, with one row per text and values in [0, 1].

    Repetition ratios are squared to downweight the mild repetition in good texts, such as refrains and headings.
    """
    ratios = (
        (counts["word_chars"], _MAX_MEAN_WORD_LENGTH * counts["n_words"]),
        (counts["n_symbols"], counts["word_chars"]),
        (counts["n_dup_lines"] ** 2, counts["n_lines"] ** 2),
        (counts["n_repeat_words"] ** 2, counts["n_words"] ** 2),
        (counts["n_symbol_words"], counts["n_words"]),
        (counts["n_letterless_words"], counts["n_words"]),
        (counts["n_upper_words"], counts["n_words"]),
        (counts["n_noisy_words"], counts["n_words"]),
    )
    return np.column_stack(
        [np.minimum(count / np.maximum(total, 1), 1) for count, total in ratios]
    )


def fit_isolation_forest(
    feature_matrix: np.ndarray, n_trees: int, rows_per_tree: int, seed: int
) -> TreeEnsemble:
    """Fit an isolation forest. With fewer than two rows there are no outliers, so every text scores 0.

    Split thresholds are drawn from the node's remaining feature range, not from the range observed in its rows.
    Otherwise the trees would amplify harmless differences between clean texts, such as one capitalised word,
    until they scored as more anomalous than common types of low-quality text.
    """
    n_rows = min(rows_per_tree, len(feature_matrix))
    forest = TreeEnsemble.unsplit(n_trees, math.ceil(math.log2(rows_per_tree)))
    if n_rows < 2:
        forest.leaves[:] = np.inf
        return forest
    rng = np.random.default_rng(seed)

    def grow_subtree(
        tree: int, node: int, rows: np.ndarray, bounds: dict[int, tuple[float, float]]
    ) -> None:
        level = (node + 1).bit_length() - 1
        if len(rows) <= 1 or level == forest.depth:
            leaf = (node + 1 - 2**level) << (forest.depth - level)
            forest.leaves[tree, leaf] = level + _expected_path_length(len(rows))
            return
        feature = int(rng.integers(rows.shape[1]))
        low, high = bounds.get(feature, (0.0, 1.0))
        threshold = rng.uniform(low, high)
        forest.features[tree, node], forest.thresholds[tree, node] = feature, threshold
        is_above = rows[:, feature] > threshold
        grow_subtree(
            tree, 2 * node + 1, rows[~is_above], bounds | {feature: (low, threshold)}
        )
        grow_subtree(
            tree, 2 * node + 2, rows[is_above], bounds | {feature: (threshold, high)}
        )

    for tree in range(n_trees):
        grow_subtree(
            tree,
            0,
            feature_matrix[rng.choice(len(feature_matrix), n_rows, replace=False)],
            {},
        )
    forest.leaves[:] /= np.median(forest.total(feature_matrix))
    return forest


def calibrate_threshold(
    bad_counts: np.ndarray, good_counts: np.ndarray, false_reject_cost: float
) -> float:
    """Return the threshold that minimises the loss, given the score histograms of bad and good rows.

    Ties resolve to the middle candidate. If either class is missing, there is no margin between classes to
    bisect, so ties resolve to the candidate closest to the uncalibrated threshold.
    """
    loss = np.cumsum(bad_counts) + false_reject_cost * (
        good_counts.sum() - np.cumsum(good_counts)
    )
    candidates = np.flatnonzero(loss == loss.min()) / (len(loss) - 1)
    if bad_counts.any() and good_counts.any():
        return float(candidates[len(candidates) // 2])
    return float(candidates[np.argmin(abs(candidates - UNCALIBRATED_THRESHOLD))])


def _expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / i for i in range(2, n_rows + 1))
