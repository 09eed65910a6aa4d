"""Entry points for running model-dependent jobs on a directory that has no trained model yet.

Each function fits a model, saves it to scratch storage and passes it to its job. The jobs themselves never train.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.ml import scoring
from latewatch.ml.experiments import fit_on_export
from latewatch.ml.models import LogisticBaseline
from latewatch.ml.training import train_delay_model
from latewatch.ml.what_if import what_if_promised_days
from latewatch.monitoring.fairness import fairness_report
from latewatch.sources.warehouse import Warehouse
from latewatch.streaming.requests import stream_score_requests


def fit_and_score_requests(spark: SparkSession, source: str) -> DataFrame:
    """Fit the baseline on the exports and batch-score the logged requests."""
    return scoring.score_requests_batch(
        spark, source, model=_train_baseline(spark, source)
    )


def fit_and_stream_requests(spark: SparkSession, source: str) -> DataFrame:
    """Fit the baseline on the exports and score the logged requests as a stream."""
    return stream_score_requests(spark, source, model=_train_baseline(spark, source))


def fit_and_score_open_orders(spark: SparkSession, source: str) -> DataFrame:
    """Fit the baseline on the exports and score the open orders."""
    return scoring.score_open_orders(spark, source, _train_baseline(spark, source))


def fit_and_score_scenarios(spark: SparkSession, source: str) -> DataFrame:
    """Fit the baseline on the exports and score the what-if scenario grid."""
    return scoring.score_scenario_grid(spark, source, _train_baseline(spark, source))


def fit_and_vary_promised_days(spark: SparkSession, source: str) -> DataFrame:
    """Fit the baseline on the exports and report how predicted risk varies with the promised delivery time."""
    return what_if_promised_days(spark, source, _train_baseline(spark, source))


def train_and_audit(spark: SparkSession, source: str) -> DataFrame:
    """Train the delay model on the delivery mart and return the fairness report for the selected candidate."""
    scratch_dir = Warehouse(spark).location
    train_delay_model(spark, source, scratch_dir)
    return fairness_report(spark, source, target=scratch_dir)


def _train_baseline(spark: SparkSession, source: str) -> str:
    return fit_on_export(spark, source, Warehouse(spark), LogisticBaseline())
