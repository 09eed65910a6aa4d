"""Seller rankings by revenue, overall and within each state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.functions.arithmetic import to_cents
from latewatch.functions.text import seller_alias, short_id
from latewatch.operators.joins import join_group_summaries
from latewatch.operators.sizing import materialize_if_large
from latewatch.plans.models import load_seller_mart

UNKNOWN_STATE = "N/D"


def get_top_sellers(
    sellers: DataFrame, size: int, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top ``size`` rows by revenue, each with its ``position``. Nulls sort last."""
    sort_order = [
        F.desc_nulls_last("total_revenue"),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    return (
        sellers.orderBy(*sort_order)
        .limit(size)
        .withColumn("position", F.row_number().over(Window.orderBy(*sort_order)))
    )


def top_ten_sellers(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """List the sellers with the highest revenue, each with a display label."""
    tiebreakers = ["seller_id", "seller_name", "seller_state", "seller_city"]
    has_seller_names = F.count("seller_name").over(Window.partitionBy()) > 0
    label = F.when(has_seller_names, F.coalesce("seller_name", short_id("seller_id")))
    return get_top_sellers(load_seller_mart(spark, source), size, tiebreakers).select(
        "position",
        "seller_id",
        label.otherwise(seller_alias("seller_id")).alias("seller_label"),
        F.coalesce("seller_state", F.lit(UNKNOWN_STATE)).alias("seller_state"),
        "total_revenue",
    )


def top_sellers_by_state(spark: SparkSession, source: str, ranks: int = 5) -> DataFrame:
    """Return the top sellers by revenue within each state, with their share of the state's revenue.

    Tied sellers share a rank and are all kept. State totals come from a separate aggregation instead of the window,
    so Spark can apply the rank limit in each partition before the shuffle and no task has to hold an entire state.
    """
    columns = ["seller_id", "seller_state", "total_revenue", "total_orders"]
    sellers = materialize_if_large(load_seller_mart(spark, source).select(*columns))
    rank_window = Window.partitionBy("seller_state").orderBy(
        F.desc_nulls_last("total_revenue")
    )
    top_sellers = sellers.withColumn(
        "rank_in_state", F.rank().over(rank_window)
    ).filter(F.col("rank_in_state") <= ranks)
    state_totals = sellers.groupBy("seller_state").agg(
        F.sum("total_revenue").alias("state_revenue")
    )
    revenue_pct = F.try_divide(
        100 * to_cents(F.col("total_revenue")), to_cents(F.col("state_revenue"))
    )
    return (
        join_group_summaries(top_sellers, state_totals, ["seller_state"])
        .select(
            *columns,
            "rank_in_state",
            F.round(revenue_pct, 2).alias("pct_of_state_revenue"),
        )
        .orderBy(F.asc_nulls_last("seller_state"), "rank_in_state")
    )
