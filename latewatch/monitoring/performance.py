"""Performance monitoring for deployed models: logged scores evaluated against labels exported later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.functions.arithmetic import bin_index
from latewatch.functions.risk import (
    RISK_LEVELS,
    prediction_columns,
    is_probability,
    risk_level,
)
from latewatch.functions.text import to_sql_literals
from latewatch.ml.features import LABEL, has_label
from latewatch.monitoring.metrics import (
    confusion_matrix_aggs,
    evaluate,
    rate_expr,
    with_rates,
)
from latewatch.monitoring.run_log import log_run
from latewatch.operators.joins import lookup_join
from latewatch.sources.scratch import materialize
from latewatch.sources.warehouse import Warehouse

# Each class is summarized by _SUMMARY_POINTS evenly spaced quantiles with a relative rank error of
# 1/_SKETCH_ACCURACY. Across both classes, the AUC error is at most 1/1000 + 2/4000.
_SUMMARY_POINTS = 1000
_SKETCH_ACCURACY = 4000


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the scores that have a model name, a row ID and a valid probability."""
    return scores.filter("model_name IS NOT NULL AND row_id IS NOT NULL").filter(
        is_probability(F.col("probability"))
    )


def scored_rows(
    spark: SparkSession, source: str, features: Sequence[str] = ()
) -> DataFrame:
    """Load the valid scores, joined to their labels and the requested ``features``.

    Duplicate log entries are dropped; rescoring a row counts as a separate score.
    """
    warehouse = Warehouse(spark, source)
    scores = filter_valid_scores(warehouse.read("model_scores"))
    labels = (
        warehouse.read("feature_exports")
        .filter(has_label())
        .select("row_id", LABEL, *features)
    )
    # The join co-locates duplicate scores, so deduplicating afterwards avoids a second shuffle.
    return lookup_join(scores, labels, "row_id", "inner").distinct()


def risk_decisions(spark: SparkSession, source: str) -> DataFrame:
    """Convert logged probabilities to the service's output: rounded probability, decision and risk level."""
    scores = (
        Warehouse(spark, source)
        .read("model_scores")
        .filter(is_probability(F.col("probability")))
    )
    deduplicated = scores.drop("scored_at").distinct()
    return deduplicated.select(
        "score_id", "row_id", "model_name", *prediction_columns(F.col("probability"))
    )


def model_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each logged model's confusion matrix, accuracy, precision, recall and F1."""
    scores_by_model = scored_rows(spark, source).groupBy("model_name")
    return with_rates(
        scores_by_model.agg(F.count("*").alias("n_rows"), *confusion_matrix_aggs())
    )


def model_roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute each logged model's exact ROC AUC; null if its labels contain only one class."""
    return evaluate(scored_rows(spark, source), ["model_name"]).select(
        "model_name", "n_late", "n_on_time", "roc_auc"
    )


def select_best_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Select the logged model with the best F1, also rank by accuracy and AUC, and log the run."""
    rank_cols = {
        rank_name: F.row_number().over(
            Window.orderBy(F.desc_nulls_last(metric), "model_name")
        )
        for rank_name, metric in {
            "f1_rank": "f1",
            "accuracy_rank": "accuracy",
            "auc_rank": "roc_auc",
        }.items()
    }
    ranked = evaluate(scored_rows(spark, source), ["model_name"]).withColumns(rank_cols)
    results = materialize(ranked.selectExpr("*", "f1_rank = 1 AS selected"))
    log_run(Warehouse(spark, target), "selection", results)
    return results.select(
        "model_name", "f1", "accuracy", "roc_auc", *rank_cols, "selected"
    )


def model_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compute precision, recall, false positive rate and F1 at each threshold from 0 to 100 percent.

    Each row is binned once, at the highest threshold that still predicts it as late.
    """
    probability = F.col("probability")
    threshold_bin = bin_index(
        probability, probability * 100, lambda percent: percent / 100
    )
    bin_counts = _aggregate_outcomes_by_bin(
        scored_rows(spark, source).withColumn("threshold_pct", threshold_bin),
        "threshold_pct",
        "sequence(0, 100)",
    )
    model_window = Window.partitionBy("model_name")
    cumulative_window = model_window.orderBy(F.desc("threshold_pct"))
    confusion_counts = bin_counts.withColumns(
        {
            "tp": F.sum("n_late").over(cumulative_window),
            "fp": F.sum(F.expr("n_rows - n_late")).over(cumulative_window),
            "fn": F.sum("n_late").over(model_window)
            - F.sum("n_late").over(cumulative_window),
            "n_on_time": F.sum(F.expr("n_rows - n_late")).over(model_window),
        }
    )
    return confusion_counts.select(
        "model_name",
        "threshold_pct",
        "tp",
        "fp",
        rate_expr("precision").alias("precision"),
        rate_expr("recall").alias("recall"),
        F.expr("coalesce(try_divide(fp, n_on_time), 0D) AS false_positive_rate"),
        rate_expr("f1").alias("f1"),
    )


def risk_level_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the observed late rate for each model and risk level."""
    labeled_scores = scored_rows(spark, source).withColumn(
        "risk_level", risk_level(F.col("probability"))
    )
    return _aggregate_outcomes_by_bin(
        labeled_scores, "risk_level", f"array({to_sql_literals(RISK_LEVELS)})"
    ).selectExpr(
        "model_name",
        "risk_level",
        "n_rows",
        "n_late",
        "try_divide(n_late, n_rows) AS late_rate",
        "mean_probability",
        "try_divide(n_late, sum(n_late) OVER (PARTITION BY model_name)) AS share_of_late",
    )


def approx_roc_auc_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each logged model's AUC per month and overall, from quantile sketches of its scores.

    Sketches adapt to the score distribution, unlike fixed bins, and avoid sorting the scores.
    """
    percentiles = ", ".join(
        f"{(i + 0.5) / _SUMMARY_POINTS}D" for i in range(_SUMMARY_POINTS)
    )
    period_scores = scored_rows(spark, source).selectExpr(
        "*", "explode(array(substring(string(date(scored_at)), 1, 7), 'all')) AS period"
    )
    class_quantiles = period_scores.groupBy("model_name", "period", LABEL).agg(
        F.expr("count(*) AS n"),
        F.expr(
            f"percentile_approx(probability, array({percentiles}), {_SKETCH_ACCURACY}) AS points"
        ),
    )
    period_window = "OVER (PARTITION BY model_name, period)"
    quantile_points = class_quantiles.selectExpr(
        "*",
        f"sum(n * {LABEL}) {period_window} AS late_rows",
        f"sum(n * (1 - {LABEL})) {period_window} AS on_time_rows",
    ).selectExpr("*", "explode(points) AS probability")
    return evaluate(
        quantile_points, ["model_name", "period", "late_rows", "on_time_rows"]
    ).selectExpr(
        "model_name",
        "period",
        "late_rows AS n_late",
        "on_time_rows AS n_on_time",
        "roc_auc",
    )


def _aggregate_outcomes_by_bin(
    labeled_scores: DataFrame, bin_col: str, bins_expr: str
) -> DataFrame:
    """Compute n_rows, n_late and mean_probability per model for every bin in the SQL array ``bins_expr``."""
    outcomes = F.expr(
        f"struct(count(*) AS n_rows, sum({LABEL}) AS n_late, avg(probability) AS mean) AS outcomes"
    )
    return (
        labeled_scores.groupBy("model_name", bin_col)
        .agg(outcomes)
        .groupBy("model_name")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct({bin_col}, outcomes))) AS bands"
            )
        )
        .selectExpr("*", f"explode({bins_expr}) AS {bin_col}")
        .selectExpr(
            "model_name",
            bin_col,
            f"coalesce(bands[{bin_col}].n_rows, 0) AS n_rows",
            f"coalesce(bands[{bin_col}].n_late, 0) AS n_late",
            f"bands[{bin_col}].mean AS mean_probability",
        )
    )
