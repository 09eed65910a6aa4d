"""Compact gzip CSV extracts for consumers without access to the warehouse.

The delivery and seller snapshots are built from the raw tables, not from the marts: they keep addresses
as stored and avoid join fan-out from payments and products.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from latewatch.functions.arithmetic import round_to_hundredths
from latewatch.functions.text import seller_alias, title_case
from latewatch.plans.models import Models
from latewatch.session import run_concurrently
from latewatch.sources.schemas import BIGINT, INT, TEXT, columns
from latewatch.sources.tables import CsvTable
from latewatch.sources.warehouse import Warehouse

_AMOUNT_TYPE = DecimalType(18, 2)
_TOTAL_TYPE = DecimalType(28, 2)


@dataclass(frozen=True)
class Snapshot:
    name: str
    schema: StructType
    rows: Callable[[Models], DataFrame]

    def table(self, warehouse: Warehouse) -> CsvTable:
        return CsvTable(warehouse.spark, warehouse.path(self.name), self.schema)


def delivery_rows(models: Models) -> DataFrame:
    """Return one row per delivered order, review and customer row, with the delay rounded to two decimals."""
    reviews_df = models.int_order_reviews_joined
    joined_df = models.with_customers(
        reviews_df, models.raw("customers"), ["orders", "order_reviews"]
    )
    return joined_df.withColumn(
        "delay_days", round_to_hundredths("delay_days")
    ).selectExpr(*DELIVERY.schema.names)


def seller_rows(models: Models) -> DataFrame:
    """Aggregate orders, revenue and mean price per seller and address, with a label built from ID and city."""
    items_df = models.staged("order_items").withColumn("copies", F.lit(1))
    return models.seller_sales(
        items_df, models.raw("sellers"), ["seller_state", "seller_city"]
    ).withColumns(
        {
            "total_revenue": F.expr("coalesce(total_revenue, 0)"),
            "avg_item_price": round_to_hundredths("avg_item_price"),
            "seller_name": F.concat(
                seller_alias("seller_id"),
                F.lit(" ("),
                title_case("seller_city"),
                F.lit(")"),
            ),
        }
    )


def training_rows(models: Models) -> DataFrame:
    """Return the mart's complete feature rows and label, excluding other post-delivery columns to avoid leakage."""
    complete_df = models.fct_delivery_performance.selectExpr(
        *TRAINING.schema.names
    ).dropna()
    return complete_df.withColumns(
        {
            name: round_to_hundredths(name)
            for name in ("estimated_delivery_days", "avg_freight_value")
        }
    )


DELIVERY = Snapshot(
    "snapshot_delivery",
    columns(
        order_id=TEXT,
        customer_state=TEXT,
        delay_days=_AMOUNT_TYPE,
        is_delayed=INT,
        delay_bucket=TEXT,
        review_score=INT,
    ),
    delivery_rows,
)
SELLERS = Snapshot(
    "snapshot_sellers",
    columns(
        seller_id=TEXT,
        seller_state=TEXT,
        seller_city=TEXT,
        total_orders=BIGINT,
        total_revenue=_TOTAL_TYPE,
        avg_item_price=_AMOUNT_TYPE,
        seller_name=TEXT,
    ),
    seller_rows,
)
TRAINING = Snapshot(
    "snapshot_training",
    columns(
        estimated_delivery_days=_AMOUNT_TYPE,
        order_total_value=_TOTAL_TYPE,
        avg_freight_value=_AMOUNT_TYPE,
        n_items=BIGINT,
        payment_installments=INT,
        purchase_month=INT,
        purchase_day_of_week=INT,
        customer_state=TEXT,
        primary_seller_state=TEXT,
        primary_product_category=TEXT,
        payment_type=TEXT,
        is_delayed=INT,
    ),
    training_rows,
)


def export_snapshots(
    models: Models, target: Warehouse, snapshots: Sequence[Snapshot]
) -> list[DataFrame]:
    """Overwrite the given snapshots and return DataFrames that read from the written files."""
    write_tasks = {
        spec.name: partial(spec.table(target).replace, spec.rows(models))
        for spec in snapshots
    }
    return list(run_concurrently(target.spark, write_tasks).values())


def snapshot_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the six delivery columns that the dashboard needs."""
    return export_snapshots(
        Models.at(spark, source), Warehouse(spark, target), [DELIVERY]
    )[0]


def snapshot_sellers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export seller performance, with a readable label for sources that have no seller names."""
    return export_snapshots(
        Models.at(spark, source), Warehouse(spark, target), [SELLERS]
    )[0]


def snapshot_training(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the complete feature rows and labels that the delay model trains on."""
    return export_snapshots(
        Models.at(spark, source), Warehouse(spark, target), [TRAINING]
    )[0]


def build_snapshots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export all three snapshots and report their row counts, plus review metrics per delay bucket."""
    models = Models.at(spark, source)
    deliveries, sellers, training = export_snapshots(
        models, Warehouse(spark, target), [DELIVERY, SELLERS, TRAINING]
    )
    bucket_stats = deliveries.groupBy("delay_bucket").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("bround(avg(review_score), 3) AS mean_review"),
        F.expr("bround(count_if(review_score <= 2) / count(*), 3) AS bad_share"),
        F.expr("sum(is_delayed) AS n_late"),
    )
    global_window = Window.partitionBy()
    return bucket_stats.withColumns(
        {
            "n_source_orders": models.raw("orders")
            .selectExpr("count(DISTINCT order_id)")
            .scalar(),
            "n_delivery_rows": F.sum("n_rows").over(global_window),
            "n_seller_rows": sellers.selectExpr("count(*)").scalar(),
            "n_training_rows": training.selectExpr("count(*)").scalar(),
            "late_rate": F.sum("n_late").over(global_window)
            / F.sum("n_rows").over(global_window),
        }
    ).drop("n_late")
