"""Skew-resistant joins for inputs where one key accounts for a large share of either side.

Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle,
and never on the right side of a left join. The marts hit both limitations: they join aggregates, and any raw
table may contain duplicate keys. Hot keys are therefore detected up front, and only those are salted. Without
hot keys the plan is a regular join, which can still broadcast or reuse an existing partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.operators.frames import create_literal_df
from latewatch.operators.sizing import fits_broadcast, is_small, get_shuffle_partitions
from latewatch.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, drop_null_key

_MAX_PUSHDOWN_KEYS = 500


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Run an inner or left join on ``key``, salting hot keys to spread their rows across tasks.

    Every key in ``hot_right`` must occur in ``right``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"only inner and left joins can be salted, not {how!r}")
    hot_left = hot_left if how == "left" else drop_null_key(hot_left)
    hot_right = drop_null_key(hot_right)
    if not hot_right and (not hot_left or fits_broadcast(right)):
        return left.join(right, key, how)

    salt_cols = []
    right = right.filter(f"{key} IS NOT NULL").withColumn("_matched", F.lit(True))
    if hot_left:
        left = _salt_rows(left, key, hot_left, "_left")
        right = _replicate_across_salts(right, key, hot_left, "_left")
        salt_cols += ["_left_pieces", "_left_salt"]
    if hot_right:
        left = _replicate_across_salts(left, key, hot_right, "_right")
        right = _salt_rows(right, key, hot_right, "_right")
        salt_cols += ["_right_pieces", "_right_salt"]
        # The join can fan out heavily. Based on input size alone, Spark would broadcast or coalesce partitions.
        left = left.repartition(
            get_shuffle_partitions(left.sparkSession), key, *salt_cols
        )
    joined = left.join(right, [key, *salt_cols], how)
    if hot_right and how == "left":
        # Drop unmatched replicas of hot keys: the original row has matches in other salt buckets.
        joined = joined.filter("_matched OR _right_pieces = 1")
    return joined.drop("_matched", *salt_cols)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must be unique on ``key``.

    Hot keys are detected from ``rows`` unless ``hot`` is given. Pass it if ``rows`` is expensive to compute.
    """
    return salted_join(
        rows,
        lookup_df,
        key,
        how,
        find_hot_keys(rows, key) if hot is None else hot,
        NO_HOT_KEYS,
    )


def restrict(
    rows: DataFrame, keys_of: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Filter ``rows`` to the keys present in ``keys_of``. If ``keys_of`` is small, ``rows`` is not shuffled."""
    return lookup_join(
        rows, keys_of.select(key).distinct(), key, "inner", hot
    ).selectExpr(*rows.columns)


def seek(rows: DataFrame, keys_of: DataFrame, key: str) -> DataFrame:
    """Filter like ``restrict``, for stored ``rows`` that are sorted by a non-skewed key.

    The keys, or their min/max range if there are many, are pushed down so Parquet can skip non-matching pages.
    """
    keys = keys_of.select(key).filter(F.col(key).isNotNull()).distinct()
    if not is_small(rows):
        values = [value for (value,) in keys.take(_MAX_PUSHDOWN_KEYS + 1)]
        if len(values) > _MAX_PUSHDOWN_KEYS:
            rows = rows.filter(
                F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())
            )
        else:
            rows = rows.filter(_equals_any(F.col(key), values))
    return rows.join(keys, key, "left_semi").select(rows.columns)


def join_group_summaries(
    rows: DataFrame, summaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's single summary row, using a null-safe match on ``by``.

    Unless one side is broadcast, both are reshuffled, so AQE can split a skewed group.
    """
    group_key = F.struct(*by).alias("_group")
    return (
        rows.select("*", group_key)
        .join(summaries.select("*", group_key).drop(*by), "_group")
        .drop("_group")
    )


def _equals_any(column: Column, values: Sequence) -> Column:
    """Build a balanced OR tree of equality checks. Parquet pushdown reduces a long ``IN`` list to its min and max."""
    if len(values) < 2:
        return column == values[0] if values else F.lit(False)
    return _equals_any(column, values[: len(values) // 2]) | _equals_any(
        column, values[len(values) // 2 :]
    )


def _salt_rows(df: DataFrame, key: str, hot: HotKeys, side: str) -> DataFrame:
    """Assign each row to one of its key's salt buckets, spreading even identical rows from a single file.

    The salt depends on the row's position in its partition. Partitions are sorted first to keep retries deterministic.
    """
    sorted_df = _with_salt_count(df, key, hot, side).sortWithinPartitions(
        F.xxhash64(*df.columns), *df.columns
    )
    return sorted_df.selectExpr(
        "*",
        f"int(pmod(xxhash64(monotonically_increasing_id()), {side}_pieces)) AS {side}_salt",
    )


def _replicate_across_salts(
    df: DataFrame, key: str, hot: HotKeys, side: str
) -> DataFrame:
    """Replicate each row into every salt bucket of its key."""
    explode_expr = f"explode(sequence(0, {side}_pieces - 1)) AS {side}_salt"
    return _with_salt_count(df, key, hot, side).selectExpr("*", explode_expr)


def _with_salt_count(df: DataFrame, key: str, hot: HotKeys, side: str) -> DataFrame:
    salt_counts = create_literal_df(
        df.sparkSession, hot.items(), f"_hot {dict(df.dtypes)[key]}, _pieces int"
    )
    # Safe to broadcast: at most MAX_HOT_KEYS rows per scanned table.
    return df.join(
        F.broadcast(salt_counts), F.expr(f"{key} <=> _hot"), "left"
    ).selectExpr(*df.columns, f"coalesce(_pieces, 1) AS {side}_pieces")
