"""Detection of hot join keys, which have too many rows for one task. It affects query plans, never results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.operators.frames import create_literal_df, union_all
from latewatch.operators.sizing import is_small, get_shuffle_partitions, task_rows
from latewatch.session import run_concurrently

# Maps each hot key value to its number of salt buckets.
HotKeys = Mapping[str | int | None, int]
NO_HOT_KEYS: HotKeys = MappingProxyType({})

# A key outside the top 10,000 has under 0.01% of the rows. It is still joined, but without salting.
MAX_HOT_KEYS = 10_000
# Several salt buckets can hash to the same task, so each is sized to a fraction of a task's capacity.
_SALT_BUCKETS_PER_TASK = 4
_SAMPLED_ROWS_PER_SALT_BUCKET = 50
_SAMPLED_ROWS_PER_FACTOR = 4


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Use a small sample to find values of ``key``, including null, with too many rows for one salt bucket."""
    if is_small(df):
        return NO_HOT_KEYS
    spark = df.sparkSession
    bucket_rows = task_rows(spark) / _SALT_BUCKETS_PER_TASK
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / bucket_rows)
    salt_count_expr = F.ceil(F.count("*") / (fraction * bucket_rows)).alias("pieces")
    salt_counts = (
        df.select(key).sample(fraction, seed=0).groupBy(key).agg(salt_count_expr)
    )
    top_keys = (
        salt_counts.filter("pieces > 1").orderBy(F.desc("pieces")).take(MAX_HOT_KEYS)
    )
    return {
        value: min(n_salts, _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark))
        for value, n_salts in top_keys
    }


def find_join_hot_keys(tables: Mapping[str, DataFrame], key: str) -> dict[str, HotKeys]:
    """For each of the ``tables`` joined on ``key``, find the values whose join output exceeds one salt bucket.

    Output size is the product of the per-table row counts, so a value can be hot without being skewed in any one
    table. Frequent values in any table are identified from a sample, then counted exactly in every table.
    """
    keys = union_all(
        df.select(key, F.lit(name).alias("table")) for name, df in tables.items()
    )
    spark = keys.sparkSession
    bucket_rows = task_rows(spark) / _SALT_BUCKETS_PER_TASK
    fraction = min(1.0, _SAMPLED_ROWS_PER_FACTOR / math.sqrt(bucket_rows))
    sampled = (
        keys.sample(fraction, seed=0).groupBy(key, "table").count().filter("count > 1")
    )
    candidates = (
        sampled.orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(F.col(key).alias("_repeated"))
    )
    grouped = keys.join(
        F.broadcast(candidates), F.expr(f"{key} <=> _repeated"), "left_semi"
    ).groupBy(key, "table")
    hot_by_table = {name: {} for name in tables}
    fanout = {}
    for value, table, n_rows in sorted(
        grouped.count().collect(), key=lambda row: (row["count"], row.table)
    ):
        # Salt each table for its fan-out with the tables that have fewer rows for this value. Null keys never match.
        fanout[value] = n_rows if value is None else n_rows * fanout.get(value, 1)
        n_salts = min(
            math.ceil(fanout[value] / bucket_rows),
            n_rows,
            _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark),
        )
        if n_salts > 1:
            hot_by_table[table][value] = n_salts
    return hot_by_table


def find_inherited_hot_keys(
    df: DataFrame, key: str, parent_key: str, hot_parents: HotKeys
) -> HotKeys:
    """Find the values of ``key`` that become hot after a join on ``parent_key`` fans out the rows of ``df``."""
    parents = drop_null_key(hot_parents)
    if not parents:
        return NO_HOT_KEYS
    schema = f"{parent_key} {dict(df.dtypes)[parent_key]}, pieces int"
    # Safe to broadcast: at most MAX_HOT_KEYS rows per scanned table.
    salt_counts = F.broadcast(
        create_literal_df(df.sparkSession, parents.items(), schema)
    )
    pairs = df.select(key, parent_key).join(salt_counts, parent_key).distinct()
    return dict(
        pairs.groupBy(key)
        .agg(F.sum("pieces").alias("pieces"))
        .orderBy(F.desc("pieces"))
        .take(MAX_HOT_KEYS)
    )


def drop_null_key(hot: HotKeys) -> HotKeys:
    """Remove the null entry from ``hot``, for a join side whose null keys never reach the join."""
    return {value: n_salts for value, n_salts in hot.items() if value is not None}


def merge_hot_keys(hot_key_maps: Iterable[HotKeys]) -> HotKeys:
    """Sum the salt bucket counts per hot key, for data derived from several tables."""
    salt_counts = Counter()
    for hot in hot_key_maps:
        salt_counts.update(hot)
    return salt_counts


class HotKeyFinder:
    """Detects and caches hot keys per table and column. Source tables are cheaper to scan than join results."""

    def __init__(self, get_table: Callable[[str], DataFrame]):
        self._table_named = get_table
        self._found: dict[tuple[str, str], HotKeys] = {}

    def __call__(self, key: str, *tables: str) -> HotKeys:
        """Return the values of ``key`` that are hot in any of ``tables``."""
        self.search((table, key) for table in tables)
        return merge_hot_keys(self._found[table, key] for table in tables)

    def search(self, columns: Iterable[tuple[str, str]]) -> None:
        """Detect hot keys for (table, key) pairs concurrently and cache them for later joins.

        Tables listed with the same key are assumed to be joined on it.
        """
        tables_by_key = defaultdict(dict)
        for table, key in columns:
            tables_by_key[key][table] = self._table_named(table)
        jobs = {}
        for key, tables in tables_by_key.items():
            if all((table, key) in self._found for table in tables):
                continue
            if all(map(is_small, tables.values())):
                self._found.update({(table, key): NO_HOT_KEYS for table in tables})
            else:
                jobs[key] = partial(self._search_one, tables, key)
        if jobs:
            run_concurrently(next(iter(tables.values())).sparkSession, jobs)

    def _search_one(self, tables: Mapping[str, DataFrame], key: str) -> None:
        if len(tables) == 1:
            hot_by_table = {
                table: find_hot_keys(df, key) for table, df in tables.items()
            }
        else:
            hot_by_table = find_join_hot_keys(tables, key)
        self._found.update({(table, key): hot for table, hot in hot_by_table.items()})
