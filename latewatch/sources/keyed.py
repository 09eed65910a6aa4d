"""Merge-on-read upserts into Parquet without rewriting the table.

Order IDs are random, so any batch of changes touches every partition, however the table is partitioned.
Changed rows are therefore appended as a patch, and supersede older rows with the same key at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.text import quote_name
from latewatch.operators.joins import lookup_join, restrict, seek
from latewatch.operators.sizing import estimate_input_bytes
from latewatch.sources.tables import Table, build_parquet_union_sql

# Only patches have these columns. A row where ``_is_row`` is false is a tombstone for its key.
_METADATA_COLUMNS = ("_is_row", "_version")
# Patch keys are broadcast up to this total patch size, so that reading the table does not shuffle it.
MAX_PATCH_BYTES = 128 << 20
# A key may take a few bytes on disk, but takes hundreds in the single task that builds the broadcast.
MAX_PATCH_ROWS = 500_000


class KeyedTable:
    """A table that supports upserts by key, at a cost proportional to the size of the change.

    Any table can be patched. Patches are compacted into a new full version once there are ``max_patches`` of them
    or they are too large to broadcast. A table used only for lookups is instead sorted by key (``in_key_order``),
    which lets a lookup skip most of the data regardless of patch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        max_patches: int = 24,
        in_key_order: bool = False,
    ):
        self.stored = Table(spark, path)
        self.key = key
        self.max_patches = max_patches
        self.in_key_order = in_key_order

    def exists(self) -> bool:
        return self.stored.exists()

    def patch(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        batch: int | None = None,
        note: str = "",
    ) -> None:
        """Upsert ``df``, replacing all stored rows whose key appears in ``df`` or in ``cleared``."""
        version_expr = f"{self.stored.next_number()} AS _version"
        patch_df = df.selectExpr("*", "true AS _is_row", version_expr)
        if cleared is not None:
            tombstones_df = cleared.selectExpr(
                self.key, "false AS _is_row", version_expr
            )
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.stored.append(self._laid_out(patch_df), batch, note)
        patch_paths = self._patches()
        exceeds_broadcast_limit = (
            patch_paths
            and not self.in_key_order
            and not self._fit_broadcast(patch_paths)
        )
        if exceeds_broadcast_limit or len(patch_paths) >= self.max_patches:
            self.stored.rewrite(self._laid_out(self.read()))

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_of``."""

        def scan(folders: list[str]) -> DataFrame:
            df = self.stored.scan(folders)
            return (
                df
                if keys_of is None
                else (seek if self.in_key_order else restrict)(df, keys_of, self.key)
            )

        versions = self.stored.versions()
        patch_paths = [version.path for version in versions if not version.is_full]
        if not patch_paths:
            return scan(self.stored.folders()[:1]).drop(*_METADATA_COLUMNS)
        patches_df = scan(patch_paths)
        df = patches_df.filter("_is_row")
        if len(versions) == 1:
            # The only version is a patch, so there are no older rows to supersede.
            return df.filter(F.col(self.key).isNotNull()).drop(*_METADATA_COLUMNS)
        if versions[0].is_full:
            df = df.unionByName(scan([versions[0].path]), allowMissingColumns=True)
        latest_version = F.max("_version").alias("_newest")
        if estimate_input_bytes(patches_df) <= MAX_PATCH_BYTES and self._fit_broadcast(
            patch_paths
        ):
            joined_df = df.join(
                F.broadcast(
                    patches_df.coalesce(1).groupBy(self.key).agg(latest_version)
                ),
                self.key,
                "left",
            )
        else:
            joined_df = lookup_join(
                df, patches_df.groupBy(self.key).agg(latest_version), self.key
            )
        return joined_df.filter("_version <=> _newest").select(
            df.drop(*_METADATA_COLUMNS).columns
        )

    def as_sql(self) -> str:
        """Return a SQL query over the table's current files that is equivalent to ``read``."""
        base_paths = [
            version.path for version in self.stored.versions() if version.is_full
        ]
        if not (patch_paths := self._patches()):
            return self.stored.as_sql()
        columns = ", ".join(map(quote_name, self.read().columns))
        key = quote_name(self.key)
        patches_sql = build_parquet_union_sql(patch_paths)
        latest_sql = f"(SELECT {key}, max(_version) AS _version FROM ({patches_sql}) GROUP BY {key}) AS newest"
        changed_sql = f"SELECT {columns} FROM ({patches_sql}) JOIN {latest_sql} USING ({key}, _version) WHERE _is_row"
        if not base_paths:
            return changed_sql
        hint = "/*+ BROADCAST(newest) */" if self._fit_broadcast(patch_paths) else ""
        unchanged_sql = f"SELECT {hint} {columns} FROM ({build_parquet_union_sql(base_paths)}) LEFT ANTI JOIN {latest_sql} USING ({key})"
        return f"{changed_sql} UNION ALL {unchanged_sql}"

    def _patches(self) -> list[str]:
        return [
            version.path for version in self.stored.versions() if not version.is_full
        ]

    def _fit_broadcast(self, patch_paths: list[str]) -> bool:
        patches_df = self.stored.scan(patch_paths)
        return (
            estimate_input_bytes(patches_df) <= MAX_PATCH_BYTES
            and patches_df.count() <= MAX_PATCH_ROWS
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.key) if self.in_key_order else df
