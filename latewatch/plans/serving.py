"""Publish the marts under stable catalog names, first from the raw data and then with the change log applied."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from latewatch.operators.frames import create_literal_df, union_all
from latewatch.plans.changes import upsert_orders
from latewatch.plans.marts import publish_marts
from latewatch.plans.models import LAYERS
from latewatch.sources import catalog
from latewatch.sources.warehouse import Warehouse

# Trial run output is temporary, so it must not replace the catalog entries of a persistent target.
TRIAL_DATABASE = "trial_marts"


def publish_mart_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish and register the five marts, republish with the upserted orders, and return counts for both runs.

    Marts are registered as ``<database>.<mart>`` and counted through the catalog. Any later job that publishes marts
    to ``target`` refreshes these tables, and ``attach_tables`` registers them in another session.
    """
    raw = Warehouse(spark, source)
    marts = Warehouse(spark, target)
    publish_marts(raw, marts)
    table_names = catalog.register_tables(
        marts, LAYERS["marts"], database if target else TRIAL_DATABASE
    )
    counts = [(1, *row) for row in _count_rows_via_catalog(spark, table_names)]
    publish_marts(raw, marts, orders=upsert_orders(spark, source, marts.location))
    counts += [(2, *row) for row in _count_rows_via_catalog(spark, table_names)]
    schema = "publish_no int, mart string, table_name string, n_rows bigint, n_keys bigint, n_late bigint"
    return create_literal_df(spark, counts, schema)


def _count_rows_via_catalog(
    spark: SparkSession, table_names: Mapping[str, str]
) -> list[Row]:
    def count_mart_rows(mart: str) -> DataFrame:
        df = spark.table(table_names[mart])
        n_late = F.expr(
            "count_if(is_delayed = 1)" if "is_delayed" in df.columns else "bigint(NULL)"
        ).alias("n_late")
        counts_df = df.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(df[0]).alias("n_keys"),
            n_late,
        )
        return counts_df.select(
            F.lit(mart).alias("mart"), F.lit(table_names[mart]).alias("table_name"), "*"
        )

    return union_all(map(count_mart_rows, LAYERS["marts"])).collect()
