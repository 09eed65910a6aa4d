"""Interpolated Kneser-Ney character language models, stored as sorted arrays of hashes.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). An n-gram is a row of
code points, where the last is predicted from the preceding context.

Models too large for one machine are estimated with Spark and stored as a table of entries. The entries needed by a
set of n-grams form partial models, which assign those n-grams the same probabilities as the full models.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.llm.arrays import combine_hashes, look_up, hash_integers
from latewatch.sources.scratch import materialize

# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 65_536


@dataclass(frozen=True)
class NgramTable:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``left_over``) for one order."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model. ``orders`` holds one table per order, starting with unigrams."""

    orders: tuple[NgramTable, ...]

    @classmethod
    def estimate(cls, grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from the ``counts`` of distinct ``grams``. Lower orders use continuation counts."""
        tables = []
        while grams.shape[1]:
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_indices = np.unique(
                gram_hashes(grams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            hashes, first_indices = np.unique(gram_hashes(grams), return_index=True)
            discounted_probs = (counts - discount) / totals[context_indices]
            tables.append(
                NgramTable(
                    hashes,
                    discounted_probs[first_indices],
                    contexts,
                    discount * np.bincount(context_indices) / totals,
                )
            )
            _, first_indices, counts = np.unique(
                gram_hashes(grams[:, 1:]), return_index=True, return_counts=True
            )
            grams = grams[first_indices, 1:]
        return cls(tuple(reversed(tables)))


def estimate_entries(counts: DataFrame, order: int) -> DataFrame:
    """Run a distributed ``CharacterModel.estimate`` on a table of counts ``n`` per ``model`` index and ``gram``.

    Each entry holds the ``hash`` of an n-gram or context and its ``value``. ``part`` indexes the target arrays, ordered
    by model, then by length, with n-grams before contexts. Rows per context are bounded by the alphabet size.
    """
    parts = []
    for length in range(order, 0, -1):
        if length < order:
            suffix = F.substring("gram", 2, length).alias("gram")
            counts = materialize(
                counts.groupBy("model", suffix).agg(F.count("*").alias("n"))
            )
        n_singletons = F.count_if(F.col("n") == 1)
        n_doubletons = F.count_if(F.col("n") == 2)
        discounts = counts.groupBy("model").agg(
            ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias(
                "discount"
            )
        )
        grams = counts.join(F.broadcast(discounts), "model").withColumn(
            "context", F.substring("gram", 1, length - 1)
        )
        discounted_prob = (F.col("n") - F.col("discount")) / F.sum("n").over(
            Window.partitionBy("model", "context")
        )
        backoff_weight = F.first("discount") * F.count("*") / F.sum("n")
        contexts = grams.groupBy("model", "context").agg(backoff_weight.alias("value"))
        part = 2 * (F.col("model") * order + length - 1)
        parts.append(
            grams.withColumn("value", discounted_prob).select(
                part, _gram_hash_column("gram", length), "value"
            )
        )
        parts.append(
            contexts.select(part + 1, _gram_hash_column("context", length - 1), "value")
        )
    return materialize(
        reduce(lambda acc, df: acc.union(df), parts).toDF("part", "hash", "value")
    )


def required_hashes(grams: np.ndarray) -> np.ndarray:
    """Return the distinct hashes that ``probabilities`` looks up for ``grams``."""
    suffixes = [grams[:, start:] for start in range(grams.shape[1])]
    return np.unique(
        np.concatenate(
            [
                gram_hashes(subgrams)
                for suffix in suffixes
                for subgrams in (suffix, suffix[:, :-1])
            ]
        )
    )


def build_models(entries: pa.Table, n_models: int, order: int) -> list[CharacterModel]:
    """Build models from a subset of the ``estimate_entries`` output. Duplicate rows are allowed."""
    parts, hashes, values = (
        entries[name].to_numpy() for name in ("part", "hash", "value")
    )
    sort_indices = np.lexsort((hashes, parts))
    indices_by_part = np.split(
        sort_indices,
        np.searchsorted(parts[sort_indices], np.arange(1, 2 * n_models * order)),
    )
    arrays = [(hashes[indices], values[indices]) for indices in indices_by_part]
    tables = [
        NgramTable(*grams, *contexts)
        for grams, contexts in zip(arrays[::2], arrays[1::2])
    ]
    return [
        CharacterModel(tuple(tables[start : start + order]))
        for start in range(0, len(tables), order)
    ]


def probabilities(models: list[CharacterModel], grams: np.ndarray) -> np.ndarray:
    """Return the conditional probability of each n-gram's last character, with one row per model.

    Each distinct lower-order n-gram is evaluated once. Lookups are fastest when ``grams`` is sorted by hash.
    """
    length = grams.shape[1]
    if not length:
        return np.full((len(models), len(grams)), 1 / ALPHABET_SIZE)
    _, first_indices, suffix_indices = np.unique(
        gram_hashes(grams[:, 1:]), return_index=True, return_inverse=True
    )
    probs = probabilities(models, grams[first_indices, 1:])[:, suffix_indices]
    hashes = gram_hashes(grams)
    contexts, context_indices = np.unique(
        gram_hashes(grams[:, :-1]), return_inverse=True
    )
    for model_probs, model in zip(probs, models):
        table = model.orders[length - 1]
        model_probs *= look_up(table.contexts, table.left_over, contexts, 1.0)[
            context_indices
        ]
        model_probs += look_up(table.grams, table.shares, hashes, 0.0)
    return probs


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(grams), np.int64)
    for code_points in grams.T:
        hashes = combine_hashes(hashes, hash_integers(code_points))
    return hashes


def _gram_hash_column(column: str, length: int) -> Column:
    """Apply ``gram_hashes`` to a string column. Every value must have exactly ``length`` characters."""

    @F.arrow_udf("long")
    def hash_grams(grams: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            "".join(grams.to_pylist()).encode("utf-32-le"), np.uint32
        )
        return pa.array(gram_hashes(code_points.reshape(len(grams), length)))

    return hash_grams(column)
