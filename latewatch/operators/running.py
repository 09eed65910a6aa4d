"""Running totals and row numbers over groups of any size.

A window sorts each group in a single task. Exact quantiles, AUC, drift distances and stratified splits
all run over a few very large groups, so this module range-partitions the rows evenly and processes each
partition in its own task, offset by the totals of the preceding partitions. A plain window is used only
when the entire input fits in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.sizing import is_small
from latewatch.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    amounts: Sequence[str] = (),
    rising: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative columns within each group, sorted by ``order``.

    For each column in ``amounts``, which must be non-null, ``<name>_through`` is the sum up to and including the
    current row and ``<name>_total`` is the group total. For each column in ``rising``, which must be non-decreasing,
    ``<name>_before`` is its last non-null value in a preceding row. Ties are ordered arbitrarily.
    """
    group_totals = {name: F.sum(name) for name in amounts}
    if is_small(df):
        return _with_window_totals(df, by, order, group_totals, rising)

    # Materialize so the sampled range boundaries stay the same across both passes and any retries.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    n_partitions = len(partitioned.inputFiles())
    if n_partitions <= 1:
        return _with_window_totals(
            partitioned.drop("_slice"), by, order, group_totals, rising
        )

    partition_stats = partitioned.groupBy(*by, "_slice").agg(
        *(F.sum(name).alias(name) for name in amounts),
        *(F.max(name).alias(name) for name in rising),
    )
    # One offset row per group and partition carries the group's aggregates from all preceding partitions.
    offsets = _with_window_totals(
        partition_stats, by, ["_slice"], group_totals, rising
    ).selectExpr(
        *by,
        "_slice",
        "true AS _opening",
        *(f"{name}_through - {name} AS {name}" for name in amounts),
        *(f"{name}_before AS {name}" for name in rising),
        *(f"{name}_total" for name in amounts),
    )
    with_offsets = partitioned.withColumn("_opening", F.lit(False)).unionByName(
        offsets, allowMissingColumns=True
    )
    repartitioned = with_offsets.repartitionById(n_partitions, "_slice")
    carried_totals = {name: F.max(f"{name}_total") for name in amounts}
    cumulative = _with_window_totals(
        repartitioned,
        [*by, "_slice"],
        [F.desc("_opening"), *order],
        carried_totals,
        rising,
    )
    return cumulative.filter("NOT _opening").drop("_slice", "_opening")


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_size``."""
    numbered = with_running_totals(df.withColumn("_row", F.lit(1)), by, order, ["_row"])
    return numbered.selectExpr(
        *df.columns, "_row_through AS position", "_row_total AS group_size"
    )


def _with_window_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    totals: dict[str, Column],
    rising: Sequence[str],
) -> DataFrame:
    """Add the cumulative columns using plain windows. ``totals`` maps each amount to its group total aggregate."""
    window = Window.partitionBy(*by).orderBy(*order)
    frame_ends = (-1, Window.currentRow, Window.unboundedFollowing)
    preceding, cumulative, full_group = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in frame_ends
    )
    return df.withColumns(
        {f"{name}_through": F.sum(name).over(cumulative) for name in totals}
        | {f"{name}_total": total.over(full_group) for name, total in totals.items()}
        | {f"{name}_before": F.max(name).over(preceding) for name in rising}
    )
