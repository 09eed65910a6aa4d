"""The dashboard's four panels, aggregated on the cluster so that only a few dozen rows are collected."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from latewatch.operators.frames import create_literal_df, union_all
from latewatch.plans import snapshots
from latewatch.plans.models import Models
from latewatch.reports import kpis
from latewatch.reports.sellers import get_top_sellers
from latewatch.sources.scratch import materialize
from latewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_HEADLINE_KPIS = ("n_rows", "late_rate", "mean_review", "review_late", "review_on_time")
_NUM_TOP_SELLERS = 10


def build_panels(deliveries: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return (panel, position, label, value) rows. Log a warning if the late rate is implausibly high."""
    # Materialize the totals so deliveries are scanned only once; three of the panels are rollups of them.
    base_totals = materialize(
        deliveries.groupBy("customer_state", "delay_bucket").agg(*kpis.total_aggs())
    )

    def roll_up(*group_keys: str) -> DataFrame:
        return base_totals.groupBy(*group_keys).agg(*kpis.rollup_aggs())

    def to_panel(name: str, df: DataFrame, label_col: str, value_col: str) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS panel",
            "position",
            f"{label_col} AS label",
            f"double({value_col}) AS value",
        )

    overall = kpis.with_measures(roll_up()).first()
    if (overall.late_rate or 0) > kpis.HIGH_LATE_RATE:
        log.warning(
            "%.1f%% of deliveries are late; check that this is the right data",
            100 * overall.late_rate,
        )
    kpi_rows = [
        (position, name, overall[name])
        for position, name in enumerate(_HEADLINE_KPIS, start=1)
    ]
    kpi_df = create_literal_df(
        deliveries.sparkSession, kpi_rows, "position int, name string, figure double"
    )
    return union_all(
        [
            to_panel("kpi", kpi_df, "name", "figure"),
            to_panel(
                "bucket",
                kpis.mean_review_by_delay_bucket(roll_up("delay_bucket")),
                "delay_bucket",
                "mean_review",
            ),
            to_panel(
                "state",
                kpis.rank_states(roll_up("customer_state")),
                "customer_state",
                "late_rate",
            ),
            to_panel(
                "seller",
                get_top_sellers(sellers, _NUM_TOP_SELLERS, ["seller_id"]),
                "seller_id",
                "total_revenue",
            ),
        ]
    )


def dashboard_panels(
    spark: SparkSession, source: str, use_marts: bool = False
) -> DataFrame:
    """Compute the panels from the snapshots in ``source``, using the marts if requested or a snapshot is missing."""
    warehouse = Warehouse(spark, source)
    delivery_table = snapshots.DELIVERY.table(warehouse)
    seller_table = snapshots.SELLERS.table(warehouse)
    if not use_marts and delivery_table.exists() and seller_table.exists():
        return build_panels(delivery_table.read(), seller_table.read())
    models = Models.published(spark, source)
    return build_panels(models.deliveries, models.named("fct_seller_performance"))


def dashboard_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Republish the dashboard's two snapshots and compute every panel from the published files."""
    warehouse = Warehouse(spark, target)
    snapshots.export_snapshots(
        Models.at(spark, source), warehouse, [snapshots.DELIVERY, snapshots.SELLERS]
    )
    return dashboard_panels(spark, warehouse.location)
