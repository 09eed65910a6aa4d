"""Maintenance for published tables: compaction, and listing the folders that can be expired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.operators.frames import create_literal_df
from latewatch.sources import catalog, files
from latewatch.sources.warehouse import Warehouse


def compact_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Compact the appended parts or patches of a published table into one plain Parquet folder.

    Run this only while no other job is writing to the table. Streams and refreshes then resume where they left off.
    """
    warehouse = Warehouse(spark, source)
    df = warehouse.read(name)
    table = warehouse.table(name)
    if not all(version.is_full for version in table.versions()):
        table.rewrite(df)
        catalog.refresh_registered_tables(warehouse)
    return warehouse.read(name)


def list_published(spark: SparkSession, source: str) -> DataFrame:
    """List the folders of every published table and model: current ones to read, superseded ones to expire."""
    warehouse = Warehouse(spark, source)
    progress_tables = [
        f"_progress/{name}"
        for name in files.list_child_names(spark, warehouse.path("_progress"))
    ]
    rows = []
    for name in (*warehouse.names(), *sorted(progress_tables)):
        table = warehouse.table(name)
        rows += [(name, "current", version.path) for version in table.versions()]
        rows += [(name, "superseded", folder) for folder in table.superseded()]
    return create_literal_df(spark, rows, "name string, status string, folder string")
