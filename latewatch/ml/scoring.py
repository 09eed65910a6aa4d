"""Score late-delivery risk for logged requests, open orders and what-if scenarios.

Unless given a ``model`` path, each job loads the selected model from its target, falling back to its source.
If the model is missing, the job fails before writing any output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.delay import purchase_features
from latewatch.functions.risk import PREDICTION_COLUMNS, prediction_columns
from latewatch.ml.features import FEATURES, read_labelled_export, with_feature_overrides
from latewatch.ml.models import load_serving_model, with_probability
from latewatch.ml.requests import read_logged_requests, validate
from latewatch.ml.training import DRIFT_REFERENCE
from latewatch.operators.sizing import materialize_if_large
from latewatch.plans.models import Models
from latewatch.session import run_concurrently
from latewatch.sources.scratch import materialize
from latewatch.sources.warehouse import Warehouse

# Statuses of orders that are still in progress.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")

# Options in the dashboard's what-if form, and the baseline order they are applied to.
SCENARIO_MONTHS = tuple(range(1, 13))
SCENARIO_CUSTOMER_STATES = ("SP", "RJ", "MG", "BA", "PA", "AM", "RS")
SCENARIO_SELLER_STATES = ("SP", "RJ", "MG", "SC", "PR")
SCENARIO_PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")
SCENARIO_CATEGORY_COUNT = 4
BASELINE_ORDER = {
    "estimated_delivery_days": 15.0,
    "order_total_value": 150.0,
    "avg_freight_value": 25.0,
    "n_items": 1,
    "payment_installments": 3,
    "purchase_day_of_week": 3,
}


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate requests, retaining the body only for rejected ones so that it can be quarantined."""
    return validate(requests_df).withColumn("body", F.expr("nvl2(errors, body, NULL)"))


def check_logged_requests(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate and validate the logged requests, materializing the result to avoid parsing them again."""
    return materialize(validate_requests(read_logged_requests(spark, source)))


def score_valid_requests(model: PipelineModel, checked: DataFrame) -> DataFrame:
    """Return the probability, prediction and risk level of each valid request, for the scored table."""
    scored_df = with_probability(model, checked.filter("status = 'valid'"))
    return scored_df.select("request_id", *prediction_columns(F.col("probability")))


def get_rejected_requests(checked: DataFrame) -> DataFrame:
    """Return each rejected request with its errors and body, for the quarantine table."""
    return checked.filter("status = 'rejected'").select("request_id", "errors", "body")


def union_request_results(scored: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Union the scored and quarantined requests, with one row per request."""
    valid_df = scored.selectExpr("*", "'valid' AS status")
    rejected_df = quarantined.selectExpr("request_id", "errors", "'rejected' AS status")
    combined_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select("request_id", "status", "errors", *PREDICTION_COLUMNS)


def score_requests_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str | None = None,
    checked: DataFrame | None = None,
) -> DataFrame:
    """Score the deduplicated logged requests, overwriting ``scored_requests`` and ``quarantined_requests``.

    Pass the result of ``check_logged_requests`` as ``checked`` to skip validation.
    """
    classifier = load_serving_model(spark, model, target, source)
    checked = check_logged_requests(spark, source) if checked is None else checked
    warehouse = Warehouse(spark, target)
    write_tasks = {
        "scored": partial(
            warehouse.table("scored_requests").replace,
            score_valid_requests(classifier, checked),
        ),
        "quarantined": partial(
            warehouse.table("quarantined_requests").replace,
            get_rejected_requests(checked),
        ),
    }
    return union_request_results(**run_concurrently(spark, write_tasks))


def score_open_orders(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Score open orders and sort by descending risk, so that logistics can follow up the riskiest first.

    An order with multiple payments or addresses has multiple candidate rows; the highest probability is used.
    """
    classifier = load_serving_model(spark, model, source)
    # Open orders are the most recent, so read them from the raw tables; the marts may be stale.
    models = Models.at(spark, source)
    is_open = F.col("order_status").isin(*OPEN_STATUSES) & F.col("order_id").isNotNull()
    orders_df = materialize_if_large(
        models.staged("orders").filter(is_open)
    ).withColumns(purchase_features())
    models = models.using(order_item_summary=models.baskets_of(orders_df))
    candidates_df = models.with_order_details(orders_df, ["orders"]).selectExpr(
        "order_id", *FEATURES
    )
    max_risk_df = (
        with_probability(classifier, candidates_df)
        .groupBy("order_id")
        .agg(
            F.count("probability").alias("n_candidates"),
            F.max("probability").alias("probability"),
        )
    )
    predictions_df = max_risk_df.select(
        "order_id", "n_candidates", *prediction_columns(F.col("probability"))
    )
    return predictions_df.drop("is_delayed_prediction").orderBy(
        F.desc_nulls_last("delay_probability"), "order_id"
    )


def score_scenario_grid(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    months: Sequence[int] = SCENARIO_MONTHS,
    customer_states: Sequence[str] = SCENARIO_CUSTOMER_STATES,
    seller_states: Sequence[str] = SCENARIO_SELLER_STATES,
    categories: Sequence[str] | None = None,
    payment_types: Sequence[str] = SCENARIO_PAYMENT_TYPES,
    order: Mapping[str, object] | None = None,
) -> DataFrame:
    """Score every combination of the what-if form's options.

    ``categories`` defaults to the four most frequent in training; ``order`` overrides features of the baseline order.
    """
    classifier = load_serving_model(spark, model, source)
    dimensions = {
        "purchase_month": months,
        "customer_state": customer_states,
        "primary_seller_state": seller_states,
        "primary_product_category": categories,
        "payment_type": payment_types,
    }
    grid_df = (
        _get_top_categories(spark, source)
        if categories is None
        else spark.range(1).select()
    )
    for name, values in dimensions.items():
        if values is not None:
            grid_df = grid_df.withColumn(name, F.explode(F.lit(list(values))))
    grid_df = with_feature_overrides(grid_df, {**BASELINE_ORDER, **(order or {})})
    return with_probability(classifier, grid_df).select(
        *dimensions, *prediction_columns(F.col("probability"))
    )


def _get_top_categories(spark: SparkSession, source: str) -> DataFrame:
    warehouse = Warehouse(spark, source)
    train_df = (
        warehouse.read(DRIFT_REFERENCE)
        if warehouse.has(DRIFT_REFERENCE)
        else read_labelled_export(spark, source)
    )
    counts_df = train_df.groupBy("primary_product_category").count()
    return (
        counts_df.orderBy(F.desc("count"), "primary_product_category")
        .limit(SCENARIO_CATEGORY_COUNT)
        .drop("count")
    )
