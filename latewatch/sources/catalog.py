"""Stable SQL views over published tables, so that BI tools need not track versioned folders.

Each view points at its table's current files. Views are replaced atomically, so they always expose a complete table.
Registrations are stored in the warehouse, and jobs that publish marts refresh the views. With a shared metastore the
views are visible to all sessions; any other session can create them with ``attach_tables``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from latewatch.errors import MissingTableError
from latewatch.functions.text import quote_name, quote_text
from latewatch.operators.frames import create_literal_df
from latewatch.sources import files
from latewatch.sources.warehouse import KEYED_TABLES, Warehouse

_REGISTRY_TABLE = "_progress/sql_names"


def register_tables(
    warehouse: Warehouse, tables: Sequence[str], database: str | None = None
) -> dict[str, str]:
    """Register ``tables`` as views in ``database`` and return the view names of all registered tables.

    ``database`` defaults to the previously registered one, or else is derived from the warehouse folder name,
    e.g. ``warehouse_marts``.
    """
    registry = _get_registered_databases(warehouse)
    folder_name = re.sub(
        "[^a-z0-9]", "_", warehouse.location.rpartition("/")[2].lower()
    )
    database = database or next(iter(registry.values()), f"{folder_name}_marts")
    if (updated_registry := registry | dict.fromkeys(tables, database)) != registry:
        warehouse.table(_REGISTRY_TABLE).commit(
            lambda _: None, note=json.dumps(updated_registry)
        )
    return refresh_registered_tables(warehouse)


def refresh_registered_tables(warehouse: Warehouse) -> dict[str, str]:
    """Point any registered views at their tables' current files and return the view names by table."""
    spark, view_names = warehouse.spark, {}
    warehouse = Warehouse(spark, files.qualify_path(spark, warehouse.location))
    for table_name, database in _get_registered_databases(warehouse).items():
        table = (
            warehouse.keyed_table(table_name)
            if table_name in KEYED_TABLES
            else warehouse.table(table_name)
        )
        database_location = quote_text(warehouse.path("_database"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {database_location}"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_name(database)}.{table_name} AS {table.as_sql()}"
        )
        view_names[table_name] = f"{database}.{table_name}"
    return view_names


def attach_tables(spark: SparkSession, source: str) -> DataFrame:
    """Create the views registered in ``source`` in this session, without rebuilding any tables."""
    if not (view_names := refresh_registered_tables(Warehouse(spark, source))):
        raise MissingTableError(f"no table in {source} has been given a SQL name")
    return create_literal_df(
        spark, view_names.items(), "mart string, table_name string"
    )


def _get_registered_databases(warehouse: Warehouse) -> dict[str, str]:
    return json.loads(warehouse.table(_REGISTRY_TABLE).note() or "{}")
