"""Data quality checks and audits for the staging models and marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.errors import ChecksFailed
from latewatch.operators.checks import (
    Check,
    accepted_values,
    check_results,
    find_failing_values,
    not_null,
    relationships,
    unique,
)
from latewatch.operators.joins import lookup_join
from latewatch.operators.sizing import materialize_if_large
from latewatch.plans.models import Models
from latewatch.plans.snapshots import delivery_rows
from latewatch.sources.scratch import materialize

# The codes of Brazil's 26 states and its federal district.
STATES = (
    "SP RJ MG RS PR SC BA GO PE CE PA MA ES DF AM MT MS PB RN AL AC AP PI RO RR SE TO"
).split()
# Valid order statuses.
ORDER_STATUSES = "created approved invoiced processing shipped delivered canceled unavailable".split()
REVIEW_SCORES = (1, 2, 3, 4, 5)


def primary_key(model: str, column: str) -> tuple[Check, Check]:
    return unique(model, column), not_null(model, column)


CHECKS = (
    *primary_key("stg_customers", "customer_id"),
    not_null("stg_customers", "customer_state"),
    accepted_values("stg_customers", "customer_state", STATES),
    *primary_key("stg_sellers", "seller_id"),
    *primary_key("stg_products", "product_id"),
    *primary_key("stg_orders", "order_id"),
    not_null("stg_orders", "customer_id"),
    relationships("stg_orders", "customer_id", "stg_customers"),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    not_null("stg_order_items", "order_id"),
    relationships("stg_order_items", "order_id", "stg_orders"),
    not_null("stg_order_items", "price"),
    not_null("stg_order_payments", "order_id"),
    relationships("stg_order_payments", "order_id", "stg_orders"),
    not_null("stg_order_reviews", "review_score"),
    accepted_values("stg_order_reviews", "review_score", REVIEW_SCORES),
    *primary_key("dim_customers", "customer_id"),
    *primary_key("dim_sellers", "seller_id"),
    *primary_key("fct_delivery_performance", "order_id"),
    relationships("fct_delivery_performance", "customer_id", "dim_customers"),
    accepted_values("fct_delivery_performance", "is_delayed", (0, 1)),
    accepted_values("fct_delivery_performance", "review_score", REVIEW_SCORES),
    *primary_key("fct_seller_performance", "seller_id"),
    relationships("fct_seller_performance", "seller_id", "dim_sellers"),
)


def raise_on_failed_checks(results_df: DataFrame) -> None:
    """Raise ``ChecksFailed`` if the results of ``quality_checks`` contain any failed check."""
    failed_checks = results_df.filter("NOT passed").collect()
    if failed_checks:
        raise ChecksFailed(
            sorted(
                f"{row.check_name}({row.model}.{row.column_name})"
                for row in failed_checks
            )
        )


def quality_checks(
    spark: SparkSession, source: str, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Run every check and report its violation count. To add custom checks, pass ``[*CHECKS, ...]``.

    Violations are counted as rows for not_null and relationships, and distinct values for unique and accepted_values.
    For an overall pass/fail result, use ``quality_gate``.
    """
    return check_results(checks, Models.published(spark, source).named)


def quality_gate(
    spark: SparkSession, source: str, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Run every check and raise ``ChecksFailed`` if any fails."""
    results_df = materialize(quality_checks(spark, source, checks))
    raise_on_failed_checks(results_df)
    return results_df


def quality_failing_values(
    spark: SparkSession, source: str, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """List every value that fails a check, so that the source data can be corrected."""
    return find_failing_values(checks, Models.published(spark, source).named)


def quality_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the orders that fan out in the delivery mart, with the cause and the overcounted order value.

    Fan-out is computed from per-key row counts, so the duplicated rows are never generated.
    """
    models = Models.at(spark, source)

    def count_by_key(key: str, feed: str, alias: str) -> DataFrame:
        return models.staged(feed).groupBy(key).agg(F.count("*").alias(alias))

    address_counts_df = count_by_key("customer_id", "customers", "n_addresses")
    delivered_df = models.int_orders_with_delivery_delay
    joined_df = lookup_join(
        delivered_df,
        address_counts_df,
        "customer_id",
        hot=models.hot("customer_id", "orders"),
    )
    fanout_df = materialize_if_large(
        joined_df.groupBy("order_id")
        .agg(
            F.expr("count(*) AS n_order_rows"),
            F.expr("sum(coalesce(n_addresses, 1)) AS n_customer_rows"),
        )
        .join(count_by_key("order_id", "order_reviews", "n_reviews"), "order_id")
        .join(
            count_by_key("order_id", "order_payments", "n_payments"), "order_id", "left"
        )
        .selectExpr(
            "*", "n_customer_rows * n_reviews * coalesce(n_payments, 1) AS n_mart_rows"
        )
        .filter("n_mart_rows > 1")
    )
    return fanout_df.join(models.baskets_of(fanout_df), "order_id", "left").selectExpr(
        "order_id",
        "n_mart_rows",
        "n_order_rows",
        "n_customer_rows",
        "n_reviews",
        "coalesce(n_payments, 0) AS n_payments",
        "cast(order_total_value * (n_mart_rows - 1) AS decimal(28,2)) AS excess_value",
    )


def snapshot_mart_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return mismatches between the delivery snapshot and the delivery mart, two builds of the same facts."""
    models = Models.published(spark, source)
    compare_columns = ["order_id", "customer_state", "delay_bucket", "review_score"]
    snapshot_df = delivery_rows(models).selectExpr(
        *compare_columns, "true AS in_snapshot"
    )
    mart_df = models.deliveries.selectExpr(*compare_columns, "false AS in_snapshot")
    return (
        snapshot_df.unionByName(mart_df)
        .groupBy(*compare_columns)
        .agg(
            F.expr("count_if(in_snapshot) AS n_snapshot"),
            F.expr("count_if(NOT in_snapshot) AS n_mart"),
        )
        .filter("n_snapshot <> n_mart")
        .selectExpr(
            "*",
            """CASE WHEN n_mart = 0 THEN 'only_snapshot' WHEN n_snapshot = 0 THEN 'only_mart'
                    ELSE 'count' END AS difference""",
        )
    )
