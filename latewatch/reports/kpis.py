"""KPIs for delivery delays and their impact on review scores.

Rates and means are non-additive, so they are derived from additive counts and sums. The reports here and in the
dashboard and BI modules share those totals to keep measure definitions consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import delay
from latewatch.operators.frames import create_literal_df
from latewatch.operators.running import with_running_totals
from latewatch.plans.models import load_delivery_mart

# About 8% of deliveries are late. A rate above this threshold suggests a major incident or the wrong input data.
HIGH_LATE_RATE = 0.15
# States with fewer rows than this are too noisy to rank.
MIN_STATE_ROWS = 20

_TOTAL_EXPRS = {
    "n_rows": "count(*)",
    "n_late": "count_if(is_delayed = 1)",
    "n_scores": "count(review_score)",
    "n_late_scores": "count(if(is_delayed = 1, review_score, NULL))",
    "points": "coalesce(sum(review_score), 0)",
    "late_points": "coalesce(sum(if(is_delayed = 1, review_score, NULL)), 0)",
}
_MEASURE_EXPRS = (
    "try_divide(n_late, n_rows) AS late_rate",
    "try_divide(points, n_scores) AS mean_review",
    "try_divide(late_points, n_late_scores) AS review_late",
    "try_divide(points - late_points, n_scores - n_late_scores) AS review_on_time",
)


def total_aggs() -> list[Column]:
    """Return aggregate expressions that compute the additive totals from delivery rows."""
    return [F.expr(f"{expr} AS {name}") for name, expr in _TOTAL_EXPRS.items()]


def rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated totals to a coarser grain."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _TOTAL_EXPRS]


def with_measures(totals_df: DataFrame) -> DataFrame:
    """Add late_rate, mean_review, review_late and review_on_time; each is null when its denominator is zero."""
    return totals_df.selectExpr("*", *_MEASURE_EXPRS)


def mean_review_by_delay_bucket(bucket_totals: DataFrame) -> DataFrame:
    """Return the mean review score for all four delay buckets, numbered best to worst; null for empty buckets."""
    bucket_positions = enumerate(delay.DELAY_BUCKETS, start=1)
    buckets = create_literal_df(
        bucket_totals.sparkSession,
        bucket_positions,
        "position int, delay_bucket string",
    )
    return buckets.join(with_measures(bucket_totals), "delay_bucket", "left").select(
        "position", "delay_bucket", "n_scores", "mean_review"
    )


def rank_states(state_totals: DataFrame, min_rows: int = MIN_STATE_ROWS) -> DataFrame:
    """Rank states with at least ``min_rows`` rows by descending late rate. The overall rate includes unranked states."""
    states = with_measures(state_totals).selectExpr(
        "customer_state",
        "n_rows",
        "n_late",
        "late_rate",
        f"int(customer_state IS NOT NULL AND n_rows >= {min_rows:d}) AS ranked",
    )
    sort_order = [F.desc("late_rate"), "customer_state"]
    running_totals = with_running_totals(
        states, [], sort_order, ["ranked", "n_rows", "n_late"]
    )
    return running_totals.filter("ranked = 1").selectExpr(
        "int(ranked_through) AS position",
        "customer_state",
        "n_rows",
        "n_late",
        "late_rate",
        "n_late_total / n_rows_total AS overall_late_rate",
    )


def delay_impact_on_review(spark: SparkSession, source: str) -> DataFrame:
    """Measure the impact of delivery delays on review scores.

    Returns one row per delay bucket, from best to worst. The percentages of bad reviews (at most 2 stars) and
    five-star reviews use all of the bucket's mart rows as the denominator, including those without a score.
    """
    deliveries = load_delivery_mart(spark, source, basket=False)
    # Summing seconds is exact, so a mean that falls on a rounding midpoint is rounded deterministically.
    mean_delay_expr = (
        f"double(sum(seconds)) / (count(seconds) * {delay.SECONDS_PER_DAY})"
    )
    bucket_stats = (
        deliveries.withColumn("seconds", delay.delay_seconds())
        .groupBy("delay_bucket")
        .agg(
            F.expr("count(*) AS total_orders"),
            F.expr("round(avg(review_score), 2) AS avg_review_score"),
            F.expr(f"round({mean_delay_expr}, 1) AS avg_delay_days"),
            F.expr(
                "round(100 * count_if(review_score <= 2) / count(*), 1) AS pct_bad_reviews"
            ),
            F.expr(
                "round(100 * count_if(review_score = 5) / count(*), 1) AS pct_five_star"
            ),
        )
    )
    return bucket_stats.select(delay.bucket_position().alias("position"), "*").orderBy(
        "position"
    )


def headline_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the headline KPIs: volume, late rate, mean review score and the late vs. on-time score difference."""
    totals_df = load_delivery_mart(spark, source, basket=False).agg(
        F.count_distinct("order_id").alias("n_orders"), *total_aggs()
    )
    return with_measures(totals_df).selectExpr(
        "n_rows",
        "n_orders",
        "late_rate",
        "mean_review",
        "review_late",
        "review_on_time",
        "review_late - review_on_time AS review_delta",
        f"coalesce(late_rate > {HIGH_LATE_RATE}, false) AS high_late_rate",
    )


def review_by_delay_bucket(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean review score for all four delay buckets, including empty ones."""
    deliveries = load_delivery_mart(spark, source, basket=False)
    return mean_review_by_delay_bucket(
        deliveries.groupBy("delay_bucket").agg(*total_aggs())
    )


def late_rate_by_state(
    spark: SparkSession, source: str, min_rows: int = MIN_STATE_ROWS
) -> DataFrame:
    """Rank customer states with at least ``min_rows`` rows by late rate, with the overall rate for comparison."""
    deliveries = load_delivery_mart(spark, source, basket=False)
    return rank_states(
        deliveries.groupBy("customer_state").agg(*total_aggs()), min_rows
    )
