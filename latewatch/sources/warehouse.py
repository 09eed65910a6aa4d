"""A directory of named tables, used as the source and target of every job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from latewatch.errors import MissingTableError
from latewatch.operators.frames import union_all
from latewatch.sources import files
from latewatch.sources.keyed import KeyedTable
from latewatch.sources.schemas import DECLARED_TABLES, INPUT_TABLES
from latewatch.sources.scratch import create_scratch_folder
from latewatch.sources.tables import CSV_READ_OPTIONS, Table

# Published tables that support upserts, mapped to their key columns.
KEYED_TABLES = {
    "current_orders": "order_id",
    "fct_delivery_performance": "order_id",
    "order_state": "order_id",
}


class Warehouse:
    """Access to the tables in one directory. ``location`` defaults to a scratch directory for trial runs.

    A table is either published by a job or supplied externally as a ``<name>.parquet`` file or directory.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or create_scratch_folder(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def keyed_table(
        self, name: str, key: str | None = None, in_key_order: bool = False
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path(name),
            key or KEYED_TABLES[name],
            in_key_order=in_key_order,
        )

    def names(self) -> list[str]:
        """Return the sorted names of all readable tables."""
        candidates = {
            name.removesuffix(".parquet")
            for name in files.list_child_names(self.spark, self.location)
        }
        return sorted(filter(self.has, candidates))

    def has(self, name: str) -> bool:
        return self._is_supplied(name) or self.table(name).exists()

    def present(self, names: Sequence[str]) -> list[str]:
        """Filter ``names`` to readable tables, returning after a single glob check if no path matches."""
        if not files.has_glob_match(
            self.spark, f"{self.location}/{{{','.join(names)}}}*"
        ):
            return []
        return [name for name in names if self.has(name)]

    def read(self, name: str, declared: bool = True) -> DataFrame:
        """Read a table's latest published snapshot, or else its supplied data, plus any later appends.

        Input tables are read with their declared schema unless ``declared`` is false.
        """
        table = Table(
            self.spark, self.path(name), DECLARED_TABLES.get(name) if declared else None
        )
        versions = table.versions()
        if versions and name in KEYED_TABLES:
            return self.keyed_table(name).read()
        dfs = [table.scan([version.path for version in versions])] if versions else []
        if not (versions and versions[0].is_full) and self._is_supplied(name):
            dfs.insert(0, table.scan([f"{self.path(name)}.parquet"]))
        if not dfs:
            raise MissingTableError(f"there is no table {name} in {self.location}")
        return union_all(dfs)

    def read_stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream the Parquet files arriving at ``<name>.parquet``, using the table's declared schema."""
        if not self._is_supplied(name):
            raise MissingTableError(
                f"there is nothing to follow at {self.path(name)}.parquet"
            )
        reader = self.spark.readStream.schema(INPUT_TABLES[name]).options(
            **file_stream_options(files_per_batch)
        )
        # Using a glob allows the path to be either a single file or a directory.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")

    def _is_supplied(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path(name)}.parquet")


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options. Overrides Spark's default of ignoring files a week older than the newest."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a user-provided path: a published table, or a Parquet or CSV file or directory.

    For CSV files, column names come from the header and types are inferred.
    """
    if not files.has_glob_match(spark, path):
        raise MissingTableError(f"there is nothing at {path}")
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    table = Table(spark, path)
    if name in KEYED_TABLES and table.exists():
        return Warehouse(spark, parent_dir or ".").read(name)
    paths = table.folders() if table.exists() else [path]
    if path.endswith((".csv", ".csv.gz")) or files.has_glob_match(
        spark, f"{paths[0]}/*.{{csv,csv.gz}}"
    ):
        return spark.read.options(inferSchema="true", **CSV_READ_OPTIONS).csv(paths)
    return spark.read.parquet(*paths)
