"""Fairness checks that flag order segments where a model's recall is far below its overall recall."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from latewatch.ml.models import load_serving_model, with_probability
from latewatch.ml.splitting import split_dataset
from latewatch.ml.training import load_training_data
from latewatch.monitoring.metrics import (
    CONFUSION_COLUMNS,
    confusion_matrix_aggs,
    rate_expr,
    with_rates,
)
from latewatch.monitoring.performance import scored_rows
from latewatch.operators.running import with_running_totals
from latewatch.sources.scratch import materialize
from latewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A group is flagged if its recall is below this fraction of the overall recall.
ALERT_RATIO = Fraction(7, 10)
# The recall of a smaller group is mostly noise.
MIN_GROUP_ROWS = 30
SEGMENTS = ("primary_seller_state", "primary_product_category", "payment_type")
FAIRNESS_ALERT = "fairness_alert"

_GLOBAL_RATES = ("global_recall", "global_precision", "global_f1")


def audit_recall_by_segment(
    predictions: DataFrame,
    segments: Sequence[str],
    by: Sequence[str] = (),
    min_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Compute and flag recall per ``by`` group, segment column and value, in a single pass.

    Null values and values with fewer than ``min_rows`` rows are omitted but still count toward the global rates.
    ``position`` ranks the values within a segment by ascending recall.
    """
    stack_args = ", ".join(f"'{name}', string({name})" for name in segments)
    unpivoted = predictions.selectExpr(
        "*", f"stack({len(segments)}, {stack_args}) AS (segment, value)"
    )
    group_metrics = with_rates(
        unpivoted.groupBy(*by, "segment", "value").agg(*confusion_matrix_aggs()),
        ["recall", "precision"],
    )
    group_metrics = group_metrics.selectExpr(
        "*", "tp + fp + fn + tn AS n_rows", "tp + fn AS n_late"
    ).selectExpr("*", f"int(value IS NOT NULL AND n_rows >= {min_rows:d}) AS listed")
    cumulative = with_running_totals(
        group_metrics,
        [*by, "segment"],
        ["recall", "value"],
        ["listed", *CONFUSION_COLUMNS],
    )
    # Compare cross-multiplied integers so that rounding never flags a recall exactly at the threshold.
    scaled_recall = (
        f"{ALERT_RATIO.denominator} * cast(tp AS decimal(38,0)) * (tp_total + fn_total)"
    )
    scaled_threshold = f"{ALERT_RATIO.numerator} * cast(tp_total AS decimal(38,0)) * greatest(n_late, 1)"
    return (
        cumulative.filter("listed = 1")
        .withColumns(
            {
                name: rate_expr(name.removeprefix("global_"), "_total")
                for name in _GLOBAL_RATES
            }
        )
        .selectExpr(
            "*",
            "int(listed_through) AS position",
            "tp_total + fp_total + fn_total + tn_total AS global_rows",
            f"{scaled_recall} < {scaled_threshold} AS flagged",
        )
    )


def fairness_by_state(
    spark: SparkSession, source: str, min_rows: int = MIN_GROUP_ROWS
) -> DataFrame:
    """Flag customer states where a logged model's recall is below 70% of its overall recall.

    States with fewer than ``min_rows`` scored rows count only toward the overall rates.
    """
    labeled_scores = scored_rows(spark, source, ["customer_state"])
    return audit_recall_by_segment(
        labeled_scores, ["customer_state"], ["model_name"], min_rows
    ).selectExpr(
        "model_name",
        "value AS customer_state",
        "position",
        "n_rows",
        "recall",
        "precision",
        *_GLOBAL_RATES,
        "flagged",
    )


def fairness_by_segment(
    spark: SparkSession,
    source: str,
    segments: Sequence[str] = SEGMENTS,
    min_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Audit each logged model's recall, segmented by any exported columns."""
    return audit_recall_by_segment(
        scored_rows(spark, source, segments), segments, ["model_name"], min_rows
    ).selectExpr(
        "model_name",
        "segment",
        "value",
        "n_rows",
        "n_late",
        "recall",
        "precision",
        "global_recall",
        "flagged",
    )


def fairness_report(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    snapshot: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the test set, score it with the saved delay model and flag states with low recall.

    ``source`` and ``snapshot`` are as for the training job. The model is loaded from the path ``model`` if given,
    otherwise from ``target`` or else ``source``; the job fails if it is missing. Every flagged state is published to
    ``fairness_alert`` and logged as a warning.
    """
    classifier = load_serving_model(spark, model, target, source)
    mart = load_training_data(spark, source, snapshot)
    predictions = with_probability(
        classifier, split_dataset(mart).filter("split = 'test'")
    )
    report = materialize(
        audit_recall_by_segment(predictions, ["customer_state"]).selectExpr(
            "position",
            "value AS customer_state",
            "n_rows",
            "n_late",
            "tp",
            "fp",
            "recall",
            "precision",
            "flagged",
            "global_rows AS n_test",
            *_GLOBAL_RATES,
        )
    )
    alerts = (
        Warehouse(spark, target).table(FAIRNESS_ALERT).replace(report.filter("flagged"))
    )
    for row in alerts.toLocalIterator():
        message = "recall in %s (%.0f%%) is far below the overall %.0f%%"
        log.warning(
            message, row.customer_state, 100 * row.recall, 100 * row.global_recall
        )
    return report
