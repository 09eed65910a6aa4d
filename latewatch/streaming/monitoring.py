"""Streaming jobs that monitor model performance and feature drift as scores and exports arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.risk import predicted_late
from latewatch.ml.features import CATEGORICAL, LABEL, read_export, has_label
from latewatch.monitoring.drift import has_drifted
from latewatch.monitoring.metrics import CONFUSION_COLUMNS, with_rates
from latewatch.monitoring.performance import filter_valid_scores
from latewatch.operators.distances import (
    unpivot_columns,
    count_values,
    jensen_shannon_by_group,
)
from latewatch.operators.sizing import materialize_if_large
from latewatch.sources.scratch import materialize
from latewatch.sources.warehouse import Warehouse
from latewatch.streaming.repeats import deduplicate_stream
from latewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_MODEL_WEEK_KEYS = ("model_name", "week_start")


def stream_model_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``weekly_model_metrics`` by joining scores to outcomes, regardless of arrival order.

    A stream-stream join would keep every score in state indefinitely and send all scores for a row to one task.
    Instead, scores are counted per row, model and week, and buffered in a table only until their row arrives.
    Outcomes are stored sorted by id, so each batch reads only the key range that its scores cover.
    """
    inputs = Warehouse(spark, source)
    outputs = Warehouse(spark, target)
    metrics_table = outputs.table("weekly_model_metrics")
    outcomes_table = outputs.keyed_table(
        "_progress/outcomes", "row_id", in_key_order=True
    )
    pending_table = outputs.table("_progress/waiting_scores")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes_table.patch(
            batch_df.filter("model_name IS NULL").select("row_id", LABEL),
            batch=batch_id,
        )
        scores_df = batch_df.filter("model_name IS NOT NULL").drop(LABEL)
        if pending_table.exists():
            scores_df = scores_df.unionByName(pending_table.read())
        score_counts_df = _sum_by_group(
            scores_df, ("row_id", *_MODEL_WEEK_KEYS), ("warned", "cleared")
        )
        outcomes_df = materialize_if_large(outcomes_table.read(keys_of=scores_df))
        confusion_df = _confusion_counts(
            score_counts_df.join(outcomes_df.filter(has_label()), "row_id")
        )
        if metrics_table.exists():
            confusion_df = confusion_df.unionByName(
                metrics_table.read().select(confusion_df.columns)
            )
        # Write the metrics first, because they depend on the pending scores from before this batch.
        metrics_table.replace(
            with_rates(
                _sum_by_group(confusion_df, _MODEL_WEEK_KEYS, CONFUSION_COLUMNS),
                ["precision", "recall", "f1"],
            ),
            batch_id,
        )
        pending_table.replace(
            score_counts_df.join(outcomes_df, "row_id", "left_anti"), batch_id
        )

    new_scores_df = _scores_to_predictions(
        inputs.read_stream("model_scores", pace.files_per_batch)
    )
    new_outcomes_df = inputs.read_stream(
        "feature_exports", pace.files_per_batch
    ).select("row_id", LABEL)
    events_df = new_scores_df.unionByName(new_outcomes_df, allowMissingColumns=True)
    run_stream(events_df, outputs, "weekly_model_metrics", write_batch, pace)
    return metrics_table.read()


def _scores_to_predictions(scores_df: DataFrame) -> DataFrame:
    """Deduplicate valid scores, derive their week and flag each as ``warned`` (predicted late) or ``cleared``."""
    late_flag = predicted_late(F.col("probability")).cast("bigint")
    return deduplicate_stream(filter_valid_scores(scores_df), "score_id").select(
        "row_id",
        "model_name",
        F.expr("trunc(date(scored_at), 'week') AS week_start"),
        late_flag.alias("warned"),
        (1 - late_flag).alias("cleared"),
    )


def _confusion_counts(labeled_df: DataFrame) -> DataFrame:
    return labeled_df.selectExpr(
        *_MODEL_WEEK_KEYS,
        f"warned * {LABEL} AS tp",
        f"warned * (1 - {LABEL}) AS fp",
        f"cleared * {LABEL} AS fn",
        f"cleared * (1 - {LABEL}) AS tn",
    )


def _sum_by_group(
    df: DataFrame, group_columns: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def stream_category_drift(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``category_drift``: drift and values unseen in training, per export and categorical feature."""
    outputs = Warehouse(spark, target)
    drift_table = outputs.table("category_drift")
    reference_df = materialize(
        count_values(
            unpivot_columns(read_export(spark, source, "reference"), (), CATEGORICAL)
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        drift_df = jensen_shannon_by_group(reference_df, batch_df, "export_date")
        drift_table.replace(drift_df.withColumn("drifted", has_drifted()), batch_id)

    exports_df = Warehouse(spark, source).read_stream(
        "feature_exports", pace.files_per_batch
    )
    values_df = unpivot_columns(
        exports_df.filter("dataset = 'current'"), (), CATEGORICAL, ["export_date"]
    ).filter("n = 1")
    run_stream(
        count_values(values_df, ["export_date"]),
        outputs,
        "category_drift",
        write_batch,
        pace,
        "complete",
    )
    return drift_table.read()
