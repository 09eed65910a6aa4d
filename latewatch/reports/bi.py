"""Star schema export for BI tools, and measures for any combination of slicers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.operators.frames import union_all
from latewatch.plans.models import Models, load_delivery_mart
from latewatch.reports import kpis
from latewatch.session import run_concurrently
from latewatch.sources import catalog
from latewatch.sources.warehouse import Warehouse

SLICERS = ("customer_state", "delay_bucket", "primary_product_category")
# Each relationship is (fact table, dimension table, join key).
STAR_SCHEMA_RELATIONSHIPS = (
    ("fct_delivery_performance", "dim_customers", "customer_id"),
    ("fct_seller_performance", "dim_sellers", "seller_id"),
)

_MEASURES = (
    "n_rows",
    "late_rate",
    "mean_review",
    "review_on_time - review_late AS review_impact",
)


def bi_slicer_cube(spark: SparkSession, source: str) -> DataFrame:
    """Precompute the measures for every combination of state, delay bucket and product category filters.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from actual nulls: bits 4, 2 and 1 mark the
    rolled-up slicers. Rows are pre-aggregated at the finest grain so the cube does not expand the mart eightfold.
    """
    base_totals = (
        load_delivery_mart(spark, source).groupBy(*SLICERS).agg(*kpis.total_aggs())
    )
    cube_df = base_totals.cube(*SLICERS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *kpis.rollup_aggs()
    )
    return kpis.with_measures(cube_df).selectExpr("rolled_up", *SLICERS, *_MEASURES)


def bi_measures(
    spark: SparkSession,
    source: str,
    states: Sequence[str] | None = None,
    buckets: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the measures for the selected slicer values. An empty or omitted selection applies no filter."""
    deliveries = load_delivery_mart(spark, source, basket=bool(categories))
    for slicer, selected in zip(SLICERS, (states, buckets, categories)):
        if selected:
            deliveries = deliveries.filter(F.col(slicer).isin(*selected))
    return kpis.with_measures(deliveries.agg(*kpis.total_aggs())).selectExpr(*_MEASURES)


def bi_star_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the two fact and two dimension tables, and report whether each relationship is many-to-one.

    If ``target`` is set, the tables are registered in the catalog under stable names, so BI tools pick up each
    new export without reconfiguration.
    """
    models = Models.published(spark, source)
    warehouse = Warehouse(spark, target)
    names = [
        name
        for fact, dimension, _ in STAR_SCHEMA_RELATIONSHIPS
        for name in (fact, dimension)
    ]
    tables = run_concurrently(
        spark,
        {
            name: partial(warehouse.table(name).replace, models.named(name))
            for name in names
        },
    )
    if target:
        catalog.register_tables(warehouse, names)
    return union_all(
        profile_relationship(tables[fact], tables[dimension], join_key).selectExpr(
            f"'{fact}' AS fact", f"'{dimension}' AS dimension", "*"
        )
        for fact, dimension, join_key in STAR_SCHEMA_RELATIONSHIPS
    )


def profile_relationship(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str
) -> DataFrame:
    """Profile fact-to-dimension join cardinality from per-key counts, without running the join."""
    keys_df = fact_df.selectExpr(f"{join_key} AS key", "true AS in_fact").union(
        dim_df.selectExpr(join_key, "false")
    )
    key_counts = keys_df.groupBy("key").agg(
        F.expr("count_if(in_fact) AS facts"),
        F.expr("count_if(NOT in_fact) AS members"),
        F.expr("count_if(NOT in_fact AND key IS NOT NULL) AS partners"),
    )
    return key_counts.selectExpr(
        "coalesce(sum(facts), 0) AS fact_rows",
        "coalesce(sum(members), 0) AS dimension_rows",
        "coalesce(sum(if(partners = 1, facts, 0)), 0) AS matched_once",
        "coalesce(sum(if(partners > 1, facts, 0)), 0) AS matched_many",
        "coalesce(sum(if(partners = 0, facts, 0)), 0) AS unmatched",
        "count_if(partners > 0 AND facts = 0) AS unused_keys",
        "count_if(partners > 1) = 0 AS many_to_one",
    )
