"""Gradient boosting for large training sets: an array-based equivalent of Spark ML's ``GBTClassifier``.

Spark ML keeps several objects per row and scans them once per level of each tree. Here, rows are binned once and
cached in blocks at about 27 bytes per row. Each level runs one Spark job over all rows to aggregate weights and
gradients by node and bin. Only these histograms are sent to the driver, which selects the splits.

Weights and gradients are scaled to integers, so the sums are exact regardless of partitioning or task retries.
Ties between splits are broken by taking the first, whereas in Spark ML they depend on floating-point rounding.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from latewatch.ml.encoding import INPUTS
from latewatch.operators.sizing import task_rows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A batch of rows: bin indices per feature, signed weights (negative for label 0) and current margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# A feature index and the bins routed to the left child. An unsplit node routes all rows right.
Split = tuple[int, list[int]]
# The splits at each level, and each leaf's contribution to the margin.
Tree = tuple[list[list[Split]], list[float]]

# As in Spark ML, bin edges are computed from a sample. The trees are trained on all rows.
_MIN_ROWS_FOR_EDGES = 10_000
_MAX_JOINT_BINS = 4096
# Each pass reapplies the trees added since the margins were last cached.
_TREES_PER_CACHE = 4
_TREES_PER_CHECKPOINT = 13 * _TREES_PER_CACHE


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds the class probabilities for labels 0 and 1 as the ``_chances`` column."""

    edges = Param(
        Params._dummy(), "edges", "the upper edges of the bins of each numeric input"
    )
    trees = Param(Params._dummy(), "trees", "the splits and leaves of each tree")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        edges = self.getOrDefault(self.edges)
        trees = self.getOrDefault(self.trees)

        @F.arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            return pa.array(
                1
                / (
                    1
                    + np.exp(
                        -2 * _margins(_bin_inputs(features, edges, np.intp), trees, 0.0)
                    )
                )
            )

        late_probability = predict_probability(vector_to_array(INPUTS))
        return dataset.withColumn(
            "_chances", array_to_vector(F.array(1 - late_probability, late_probability))
        )


def fit_boosted_trees(
    df: DataFrame,
    numeric_bins: Sequence[int],
    category_bins: Sequence[int],
    n_trees: int,
    depth: int,
    learning_rate: float,
    seed: int,
) -> BoostedTrees:
    """Fit boosted trees with logistic loss on a checkpointed DataFrame of feature vector, label and weight.

    The vector holds numeric features, with ``numeric_bins`` giving each one's maximum bin count, followed by
    category indices, with ``category_bins`` giving each one's exclusive upper bound.
    """
    df = df.toDF("inputs", "label", "weight")
    n_rows, total_weight = df.selectExpr("count(*)", "sum(weight)").first()
    edges = _bin_edges(df, n_rows, total_weight, numeric_bins, seed)
    sizes = [*(len(feature_edges) + 1 for feature_edges in edges), *category_bins]
    # A gradient is at most four times its weight, and doubles represent integers exactly up to 2**53.
    scale = 2.0 ** (50 - math.ceil(math.log2(total_weight)))
    blocks = _build_blocks(df, n_rows, edges, sizes, scale).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    cached_rdds, trees, n_applied = [blocks], [], 0
    try:
        for tree_idx in range(n_trees):
            if tree_idx == n_applied + _TREES_PER_CACHE:
                blocks, n_applied = (
                    blocks.map(partial(_update_margins, trees[n_applied:])),
                    tree_idx,
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if tree_idx % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            # The first tree is fitted to labels of 1 and -1, which equal half the gradients at a margin of 0.
            trees.append(
                _grow_tree(
                    blocks,
                    trees[n_applied:],
                    sizes,
                    len(edges),
                    depth,
                    learning_rate if tree_idx else 0.5,
                )
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    model = BoostedTrees()
    return model.copy({model.edges: edges, model.trees: trees})


def _bin_edges(
    df: DataFrame, n_rows: int, total_weight: float, bins: Sequence[int], seed: int
) -> list[list[float]]:
    """Compute bin edges for each numeric feature, using the same sample that Spark ML draws for ``seed``."""
    spark = df.sparkSession
    fraction = min(1.0, max(max(bins) ** 2, _MIN_ROWS_FOR_EDGES) / n_rows)
    rng = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)
    sample_rdd = df._jdf.javaRDD().sample(False, fraction, rng.nextInt())
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )
    numeric_values = F.posexplode(
        F.slice(vector_to_array("inputs"), 1, len(bins))
    ).alias("input", "value")
    weights = (
        sample_df.select(numeric_values, "weight")
        .groupBy("input", "value")
        .agg(F.sum("weight").alias("weight"))
    )

    def compute_edges(group: pa.Table) -> pa.Table:
        feature = group["input"][0].as_py()
        value_weights = dict(
            zip(group["value"].to_pylist(), group["weight"].to_pylist())
        )
        return pa.table(
            {
                "input": [feature],
                "edges": [
                    _weighted_quantile_edges(
                        value_weights, fraction * total_weight, bins[feature]
                    )
                ],
            }
        )

    edges_df = weights.groupBy("input").applyInArrow(
        compute_edges, "input bigint, edges array<double>"
    )
    return [edges for _, edges in sorted(edges_df.collect())]


def _weighted_quantile_edges(
    weights: dict[float, float], expected_weight: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into bins of roughly equal weight.

    The weight of the value zero is inferred as ``expected_weight`` minus the weight of all other values.
    """
    weights.pop(0.0, None)
    if (
        remaining_weight := expected_weight - sum(weights.values())
    ) > 1e-11 * expected_weight:
        weights[0.0] = remaining_weight
    values, value_weights = np.array(sorted(weights.items())).T
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edges = []
    cumulative_weights = np.cumsum(value_weights)
    for midpoint, weight_before, weight_after in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        target = (len(edges) + 1) * expected_weight / n_bins
        if abs(weight_before - target) < abs(weight_after - target):
            edges.append(midpoint)
    return np.array(edges)


def _bin_inputs(
    features: pa.Array, edges: Sequence[Sequence[float]], dtype: np.dtype
) -> np.ndarray:
    columns = features.flatten().to_numpy().reshape(len(features), -1).T
    return np.array(
        [*map(np.searchsorted, edges, columns), *columns[len(edges) :]], dtype
    )


def _build_blocks(
    df: DataFrame,
    n_rows: int,
    edges: list[list[float]],
    sizes: Sequence[int],
    scale: float,
) -> RDD:
    """Pack binned rows into blocks. Passes are short, so use either few partitions or a multiple of the core count."""
    dtype = np.min_scalar_type(max(sizes) - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = _bin_inputs(batch["inputs"], edges, dtype)
            weights = batch["weight"].to_numpy()
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "weights": [weights.tobytes()]}
            )

    def unpack(row: Row) -> Block:
        bins = np.frombuffer(row.bins, dtype).reshape(len(sizes), -1)
        return bins, np.frombuffer(row.weights), np.zeros(bins.shape[1])

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_tasks = n_rows / task_rows(df.sparkSession)
    n_partitions = min(
        math.ceil(4 * estimated_tasks),
        n_cores * math.ceil(estimated_tasks / 2 / n_cores),
    )
    signed_weight = F.rint(F.col("weight") * scale) * (2 * F.col("label") - 1)
    weighted_df = df.select(
        vector_to_array("inputs").alias("inputs"), signed_weight.alias("weight")
    )
    return (
        weighted_df.mapInArrow(pack, "bins binary, weights binary")
        .repartition(n_partitions)
        .rdd.map(unpack)
    )


def _grow_tree(
    blocks: RDD,
    newer: Sequence[Tree],
    sizes: Sequence[int],
    n_numeric: int,
    depth: int,
    step_size: float,
) -> Tree:
    """Grow the next tree. Each leaf value is ``step_size`` times the mean gradient of its rows."""
    levels = []
    for _ in range(depth):
        histograms = blocks.mapPartitions(
            partial(_histograms, newer, levels, sizes)
        ).reduce(np.add)
        splits, means = zip(
            *(
                _best_split(np.split(node, np.cumsum(sizes)[:-1]), n_numeric)
                for node in histograms
            )
        )
        levels = [*levels, list(splits)]
    return levels, (step_size * np.ravel(means)).tolist()


def _histograms(
    newer: Sequence[Tree],
    levels: list[list[Split]],
    sizes: Sequence[int],
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    """Yield sums per node and bin, with weights in the real part and gradients in the imaginary part.

    Features are aggregated in groups using joint histograms, which are marginalized per feature at the end.
    """
    groups = _input_groups(sizes)
    joint_hists = [
        np.zeros((2 ** len(levels), *(sizes[feature] for feature in group)), complex)
        for group in groups
    ]
    for bins, weights, margins in blocks:
        row_stats = np.empty(len(weights), complex)
        row_stats.real = np.abs(weights)
        row_stats.imag = np.rint(
            4
            * weights
            / (1 + np.exp(np.copysign(2, weights) * _margins(bins, newer, margins)))
        )
        nodes = _node_indices(bins, levels)
        for group, hist in zip(groups, joint_hists):
            flat_indices = nodes.astype(np.min_scalar_type(hist.size))
            for feature in group:
                flat_indices = flat_indices * sizes[feature] + bins[feature]
            np.add.at(hist.reshape(-1), flat_indices.astype(np.intp), row_stats)
    feature_hists = {
        feature: hist.sum(
            axis=tuple(axis for axis, other in enumerate(group, 1) if other != feature)
        )
        for group, hist in zip(groups, joint_hists)
        for feature in group
    }
    yield np.hstack([feature_hists[feature] for feature in range(len(sizes))])


def _input_groups(sizes: Sequence[int]) -> list[list[int]]:
    groups = []
    for feature in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        for group in groups:
            if math.prod(sizes[i] for i in (*group, feature)) <= _MAX_JOINT_BINS:
                group.append(feature)
                break
        else:
            groups.append([feature])
    return groups


def _best_split(
    histograms: Sequence[np.ndarray], n_numeric: int
) -> tuple[Split, tuple[float, float]]:
    """Return the split that most reduces a node's gradient variance, and the mean gradient of each child.

    Categories are sorted by mean gradient, so the optimal subset is a prefix. Categories with no rows go right.
    """
    total = histograms[0].sum()
    best_gain = 0.0
    best = ((0, []), (0.0, total.imag / max(total.real, 1)))
    for feature, hist in enumerate(histograms):
        order = np.flatnonzero(hist.real)
        if len(order) < 2:
            continue
        if feature >= n_numeric:
            order = order[
                np.argsort(hist.imag[order] / hist.real[order], kind="stable")
            ]
        left = np.cumsum(hist[order[:-1]])
        right = total - left
        left_means = left.imag / left.real
        right_means = right.imag / right.real
        gains = left.real * right.real * (left_means - right_means) ** 2
        if gains[split_idx := gains.argmax()] > best_gain:
            left_bins = (
                order[: split_idx + 1]
                if feature >= n_numeric
                else np.arange(order[split_idx] + 1)
            )
            best_gain = gains[split_idx]
            best = (
                (feature, left_bins.tolist()),
                (left_means[split_idx], right_means[split_idx]),
            )
    return best


def _node_indices(bins: np.ndarray, levels: list[list[Split]]) -> np.ndarray:
    """Return the index of the node each row reaches after traversing ``levels``, numbered from the left."""
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(levels)))
    for level in levels:
        goes_left = np.zeros(len(nodes), bool)
        for node, (feature, left_bins) in enumerate(level):
            goes_left |= (nodes == node) & _is_in_bins(bins[feature], left_bins)
        nodes = 2 * nodes + ~goes_left
    return nodes


def _is_in_bins(bins: np.ndarray, selected_bins: list[int]) -> np.ndarray:
    if max(selected_bins, default=-1) < len(selected_bins):
        return bins < len(selected_bins)
    mask = np.zeros(max(selected_bins) + 2, bool)
    mask[selected_bins] = True
    return mask.take(bins, mode="clip")


def _margins(
    bins: np.ndarray, trees: Sequence[Tree], margins: np.ndarray | float
) -> np.ndarray:
    for levels, leaves in trees:
        margins = margins + np.take(leaves, _node_indices(bins, levels))
    return margins


def _update_margins(trees: Sequence[Tree], block: Block) -> Block:
    bins, weights, margins = block
    return bins, weights, _margins(bins, trees, margins)
