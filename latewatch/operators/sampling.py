"""Deterministic random sampling.

Every random value is a hash of the seed and the row's own values. The same rows therefore produce the
same sample regardless of ordering, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.running import with_row_number
from latewatch.operators.sizing import materialize_for_broadcast

_MAX_STRATA = 100


def with_random_row_number(
    df: DataFrame, key: str, stratum: str, seed: int
) -> DataFrame:
    """Order each stratum by a seeded hash of the unique ``key``, adding ``position`` (1-based) and ``group_size``."""
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), key))
    return with_row_number(hashed, [stratum], ["_draw", key]).drop("_draw")


def stratified_sample(df: DataFrame, stratum: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, preserving stratum proportions to within one row.

    Only row hashes are shuffled, and the sampled rows are fetched in a separate pass, so ``df``
    should be read directly from files.
    """
    counts = dict(df.groupBy(stratum).count().orderBy(stratum).take(_MAX_STRATA + 1))
    if len(counts) > _MAX_STRATA:
        raise ValueError(
            f"{stratum} has more than {_MAX_STRATA} values, too many to stratify by"
        )
    # Spark's hash skips nulls, so include a null flag for each column.
    null_flags = [f"{name} IS NULL" for name in df.columns]
    hashed = df.selectExpr(
        "*", f"xxhash64({seed:d}, {', '.join(df.columns + null_flags)}) AS _hash"
    )
    sampled = _sample_row_hashes(
        hashed.groupBy(stratum, "_hash").agg(F.count("*").alias("_copies")),
        stratum,
        counts,
        size,
    )
    return (
        hashed.join(materialize_for_broadcast(sampled), "_hash")
        .groupBy("_hash", "_wins")
        .agg(F.min(F.struct(*df.columns)).alias("_row"))
        .selectExpr("inline(array_repeat(_row, int(_wins)))")
    )


def _sample_row_hashes(
    hash_counts: DataFrame, stratum: str, counts: Mapping[Hashable, int], size: int
) -> DataFrame:
    """Return the sampled row hashes and the number of copies selected for each.

    Each row gets a pseudo-random value in [0, 1), and the lowest values per stratum are selected. Duplicate rows
    are spaced evenly across that interval, so they are sampled proportionally rather than all-or-nothing.
    """
    quotas = allocate_proportional_quotas(counts, size)
    # Only values below this threshold are ranked. The probability that they do not fill the quota is below 1e-40.
    threshold = _lookup_by_stratum(
        stratum,
        {name: min(1.0, (2 * quotas[name] + 200) / n) for name, n in counts.items()},
    )
    candidates = (
        hash_counts.withColumn("_start", F.shiftrightunsigned("_hash", 11) / 2.0**53)
        .withColumn("_drawn", F.ceil(threshold * F.col("_copies") - F.col("_start")))
        .filter("_drawn > 0")
        .selectExpr("*", "explode(sequence(0, _drawn - 1)) AS _copy")
    )
    window = Window.partitionBy(stratum).orderBy(
        F.expr("(_start + _copy) / _copies"), "_hash"
    )
    ranked = candidates.withColumn("_rank", F.row_number().over(window))
    selected = ranked.filter(F.col("_rank") <= _lookup_by_stratum(stratum, quotas))
    return selected.groupBy("_hash").agg(F.count("*").alias("_wins"))


def allocate_proportional_quotas(
    counts: Mapping[Hashable, int], sample_size: int
) -> dict[Hashable, int]:
    """Allocate ``sample_size`` in proportion to ``counts`` using the largest remainder method."""
    total = sum(counts.values())
    if total <= sample_size:
        return dict(counts)
    quotas = {name: sample_size * count // total for name, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda name: -(sample_size * counts[name] % total)
    )
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def _lookup_by_stratum(stratum: str, values: Mapping[Hashable, float]) -> Column:
    case_expr = F.lit(0)
    for name, value in values.items():
        case_expr = F.when(F.col(stratum).eqNullSafe(name), value).otherwise(case_expr)
    return case_expr
