"""Cohort retention and lifetime value by month of first purchase.

For exact counts, the mart is first aggregated to one row per buyer and month. This limits skew from high-volume
buyers such as resellers: downstream windows and joins process at most one row per month for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.operators.joins import lookup_join
from latewatch.operators.sizing import materialize_if_large
from latewatch.plans.models import Models, load_delivery_mart

# A sketch retains 2^14 hashes: it is exact up to that many customers, with about 0.8% relative error above that.
_SKETCH_SIZE_BITS = 14
_MONTH_EXPR = "trunc(date(order_purchase_timestamp), 'month') AS month"
_MONTH_NUMBER_EXPR = "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS month_number"


def customer_ltv_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly active customers, revenue and cumulative revenue for each cohort of customer accounts.

    An account's cohort is the month of its first purchase in the delivery mart, and month_number counts calendar
    months since then. Purchases without a timestamp have a null month_number and sort last in their cohort.
    """
    monthly_df = _aggregate_by_customer_month(
        load_delivery_mart(spark, source), F.sum("order_total_value").alias("revenue")
    )
    return _compute_lifetime_value(monthly_df, "customer_id", "active_customers")


def person_ltv_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Compute cohort lifetime value by person, combining each person's customer accounts.

    An account that maps to multiple persons is assigned to the one with the smallest ID.
    """
    models = Models.published(spark, source)
    revenue = F.sum("order_total_value").alias("revenue")
    person_lookup = (
        models.named("dim_customers")
        .groupBy("customer_id")
        .agg(F.min("customer_unique_id").alias("person"))
    )
    monthly_df = (
        _aggregate_by_customer_month(models.named("fct_delivery_performance"), revenue)
        .join(person_lookup.filter("person IS NOT NULL"), "customer_id")
        .groupBy("person", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return _compute_lifetime_value(monthly_df, "person", "active_persons")


def approx_cohort_activity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate active customers per cohort and month from theta sketches of their IDs."""
    return build_activity_sketches(
        load_delivery_mart(spark, source, basket=False)
    ).select(
        "cohort_month",
        "month_number",
        "n_rows",
        F.theta_sketch_estimate("customers").alias("active_customers"),
    )


def build_activity_sketches(deliveries: DataFrame) -> DataFrame:
    """Return the row count and a theta sketch of active ``customers`` for each cohort and month.

    Unlike distinct counts, sketches can be merged into quarters or intersected to measure retention
    without rescanning the mart. They are unaffected by duplicates and row order.
    """
    purchases = materialize_if_large(
        deliveries.selectExpr("customer_id", _MONTH_EXPR).dropna()
    )
    cohorts = purchases.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined_df = lookup_join(purchases, cohorts, "customer_id", "inner").selectExpr(
        "*", _MONTH_NUMBER_EXPR
    )
    # Hash the IDs first because sketches ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("customer_id"), _SKETCH_SIZE_BITS)
    return joined_df.groupBy("cohort_month", "month_number").agg(
        F.count("*").alias("n_rows"), sketch.alias("customers")
    )


def _aggregate_by_customer_month(deliveries: DataFrame, measure: Column) -> DataFrame:
    return (
        deliveries.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", F.expr(_MONTH_EXPR))
        .agg(measure)
    )


def _with_cohort(monthly_df: DataFrame, buyer_key: str) -> DataFrame:
    first_month = F.min("month").over(Window.partitionBy(buyer_key))
    return monthly_df.withColumn("cohort_month", first_month).selectExpr(
        "*", _MONTH_NUMBER_EXPR
    )


def _compute_lifetime_value(
    monthly_df: DataFrame, buyer_key: str, count_alias: str
) -> DataFrame:
    cohorts = _with_cohort(monthly_df, buyer_key).groupBy(
        "cohort_month", "month_number"
    )
    month_order = F.asc_nulls_last("month_number")
    cumulative_window = Window.partitionBy("cohort_month").orderBy(month_order)
    return (
        cohorts.agg(
            F.count("*").alias(count_alias),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
        .withColumn(
            "cumulative_revenue",
            F.sum("revenue").over(cumulative_window).cast("decimal(28,2)"),
        )
        .orderBy(F.asc_nulls_last("cohort_month"), month_order)
    )
