"""Build and publish the marts, together or individually.

Jobs read the raw tables from the ``source`` folder and publish to the ``target`` folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latewatch.errors import MissingTableError, SourceError
from latewatch.operators.frames import union_all
from latewatch.plans.models import LAYERS, Models
from latewatch.plans.staging import stage_feed
from latewatch.session import run_concurrently
from latewatch.sources import catalog
from latewatch.sources.schemas import OPTIONAL_COLUMNS, RAW_TABLES
from latewatch.sources.warehouse import Warehouse


def check_sources(raw: Warehouse) -> None:
    """Validate the raw schemas, raising one error listing all missing tables, missing columns and type mismatches."""

    def find_schema_errors(name: str) -> list[str]:
        try:
            actual_types = {
                column.name: column.dataType
                for column in raw.read(name, declared=False).schema
            }
        except MissingTableError:
            return [f"{name} does not exist"]
        errors = []
        for column in RAW_TABLES[name]:
            if column.name not in actual_types and column.name not in OPTIONAL_COLUMNS:
                errors.append(f"{name} lacks {column.name}")
            elif (
                actual_types.get(column.name, column.dataType).typeName()
                != column.dataType.typeName()
            ):
                errors.append(
                    f"{name}.{column.name} is not {column.dataType.simpleString()}"
                )
        return errors

    errors_by_table = run_concurrently(
        raw.spark, {name: partial(find_schema_errors, name) for name in RAW_TABLES}
    )
    errors = [
        error for table_errors in errors_by_table.values() for error in table_errors
    ]
    if errors:
        raise SourceError(f"in {raw.location}: " + "; ".join(errors))


def publish_marts(
    raw: Warehouse, target: Warehouse, orders: DataFrame | None = None
) -> Models:
    """Overwrite the five mart tables and return models whose marts read from those tables.

    The delivery mart is written last and aggregates the stored order lines, so their joins run only once. If given,
    ``orders`` overrides the raw orders. Catalog tables are refreshed only after all five marts are written.
    """
    check_sources(raw)
    models = (
        Models(raw.read)
        if orders is None
        else Models(raw.read, stg_orders=stage_feed("orders", orders))
    )
    for batch in (
        ("dim_customers", "dim_sellers", "fct_order_items", "fct_seller_performance"),
        ("fct_delivery_performance",),
    ):
        write_tasks = {
            name: partial(target.table(name).replace, models.named(name))
            for name in batch
        }
        models.stored.update(run_concurrently(raw.spark, write_tasks))
    models.stored["int_order_items_enriched"] = models.stored["fct_order_items"]
    catalog.refresh_registered_tables(target)
    return models


def build_marts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the marts, register the upstream models as temporary views, and return row counts per model."""
    models = publish_marts(Warehouse(spark, source), Warehouse(spark, target))
    for name in (*LAYERS["staging"], *LAYERS["intermediate"]):
        models.named(name).createOrReplaceTempView(name)
    return union_all(
        models.named(name).selectExpr(
            f"'{name}' AS model",
            f"'{layer}' AS layer",
            f"{layer == 'marts'} AS is_table",
            "count(*) AS n_rows",
        )
        for layer, names in LAYERS.items()
        for name in names
    )


def _publish_single_mart(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    marts = Warehouse(spark, target)
    written_df = marts.table(name).replace(Models.at(spark, source).named(name))
    catalog.refresh_registered_tables(marts)
    return written_df


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the customer dimension: account id, unique customer id, city and state."""
    return _publish_single_mart(spark, source, target, "dim_customers")


def dim_sellers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the seller dimension: id, name, city and state."""
    return _publish_single_mart(spark, source, target, "dim_sellers")


def fct_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish every order line with its seller, product category and total value."""
    return _publish_single_mart(spark, source, target, "fct_order_items")


def fct_delivery_performance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the main fact table: delivered, reviewed orders with delay, customer, basket and payment.

    Each order has one row per combination of its reviews, payments and customer rows. Only the review is
    required; payment, customer and basket columns are null when there is no match.
    """
    return _publish_single_mart(spark, source, target, "fct_delivery_performance")


def fct_seller_performance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish order count, revenue and mean price per seller.

    Revenue is price plus freight over all order lines, delivered or not. The grain is seller id, name and address.
    """
    return _publish_single_mart(spark, source, target, "fct_seller_performance")


def int_orders_with_delivery_delay(spark: SparkSession, source: str) -> DataFrame:
    """Return delivered orders with their delay in days, late flag and delay bucket."""
    return Models.at(spark, source).int_orders_with_delivery_delay


def int_order_reviews_joined(spark: SparkSession, source: str) -> DataFrame:
    """Return delivered orders with their delay, joined to their reviews."""
    return Models.at(spark, source).int_order_reviews_joined


def int_order_items_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Return order lines with their seller and product category, without publishing anything."""
    return Models.at(spark, source).int_order_items_enriched


def order_item_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's basket summary: item count, value, mean freight, and primary seller state and category."""
    return Models.at(spark, source).order_item_summary
