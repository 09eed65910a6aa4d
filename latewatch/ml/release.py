"""Model release workflow (training, fairness audit, initial scoring and drift check) and retraining history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.risk import RISK_LEVELS
from latewatch.ml.features import FEATURES, LABEL, read_labelled_export
from latewatch.ml.models import (
    CANDIDATES,
    SELECTED_MODEL,
    Candidate,
    load_model,
    with_probability,
)
from latewatch.ml.requests import validate_requests
from latewatch.ml.scoring import check_logged_requests, score_requests_batch
from latewatch.ml.splitting import select_trainable_rows, with_split
from latewatch.ml.training import (
    DRIFT_REFERENCE,
    compare_candidates,
    publish_training,
    get_model_path,
    train_delay_model,
)
from latewatch.monitoring.drift import measure_drift, publish_drift
from latewatch.monitoring.fairness import fairness_report
from latewatch.monitoring.metrics import evaluate
from latewatch.monitoring.run_log import RUN_LOG_TABLE
from latewatch.operators.frames import create_literal_df, union_all
from latewatch.plans.models import load_delivery_mart
from latewatch.session import run_concurrently
from latewatch.sources.scratch import materialize, create_scratch_folder
from latewatch.sources.warehouse import Warehouse


def release_delay_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Train, audit, serve and monitor the delay model, and report per state whether its predictions need review.

    A state needs review if the audit flagged it or had too few orders to evaluate it. Each step loads the training
    artifacts from ``target`` independently. If training fails, the previous model remains the serving model.
    The mart is built and the requests are parsed once, then shared across steps.
    """
    warehouse = Warehouse(spark, target)
    orders_path = f"{create_scratch_folder(spark)}/orders"

    def train() -> DataFrame:
        select_trainable_rows(load_delivery_mart(spark, source)).write.parquet(
            orders_path
        )
        return train_delay_model(
            spark, orders_path, warehouse.location, snapshot=True, candidates=candidates
        )

    upstream_tasks = {
        "trained": train,
        "checked": partial(check_logged_requests, spark, source),
    }
    training_report_df, validated_df = run_concurrently(spark, upstream_tasks).values()
    downstream_tasks = {
        "audit": partial(
            fairness_report,
            spark,
            orders_path,
            snapshot=True,
            target=warehouse.location,
        ),
        "answers": partial(
            score_requests_batch,
            spark,
            source,
            warehouse.location,
            checked=validated_df,
        ),
        "drift": partial(
            drift_of_requests, spark, source, warehouse.location, validated_df
        ),
    }
    audit_df, predictions_df, drift_df = run_concurrently(
        spark, downstream_tasks
    ).values()

    scored_df = (
        _filter_valid(validated_df)
        .select("request_id", "customer_state")
        .join(predictions_df, "request_id")
    )
    state_summary_df = scored_df.groupBy("customer_state").agg(
        F.lit(training_report_df.filter("selected").first().model_name).alias(
            "model_name"
        ),
        F.count("*").alias("n_requests"),
        *(
            F.count_if(F.col("risk_level") == level).alias(f"n_{level}")
            for level in RISK_LEVELS
        ),
        F.count_if("is_delayed_prediction").alias("n_predicted_late"),
    )
    return state_summary_df.join(audit_df, "customer_state", "left").select(
        *state_summary_df.columns,
        F.col("n_rows").alias("n_audited"),
        "recall",
        F.coalesce("flagged", F.lit(True)).alias("needs_review"),
        F.lit(drift_df.first().dataset_drift).alias("dataset_drift"),
    )


def drift_of_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checked: DataFrame | None = None,
) -> DataFrame:
    """Publish a drift report comparing the valid logged requests with the model's training data.

    Reads ``drift_reference`` from ``target``, falling back to ``source``, and fails if neither has it.
    Pass already validated requests as ``checked`` to skip validation.
    """
    warehouses = (Warehouse(spark, folder) for folder in (target, source) if folder)
    reference_warehouse = next(
        (wh for wh in warehouses if wh.has(DRIFT_REFERENCE)), Warehouse(spark, source)
    )
    reference_df = reference_warehouse.read(DRIFT_REFERENCE)
    report = measure_drift(
        reference_df,
        _filter_valid(validate_requests(spark, source) if checked is None else checked),
    )
    return publish_drift(report, Warehouse(spark, target))


def model_run_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Train on the reference exports, retrain with the current ones added, and verify that every run can be reloaded.

    Each candidate from each training round is logged and saved under a run id, then reloaded and re-evaluated on its
    test set. Reloaded metrics are reported next to the logged ones. The second round's best model is the serving model.
    """
    warehouse = Warehouse(spark, target)

    def train(*datasets: str):
        labelled_df = union_all(
            read_labelled_export(spark, source, dataset) for dataset in datasets
        )
        split_df = with_split(labelled_df.select("row_id", *FEATURES, LABEL), "row_id")
        return compare_candidates(materialize(split_df), candidates)

    # Train concurrently, then publish in order.
    comparisons = run_concurrently(
        spark,
        {1: partial(train, "reference"), 2: partial(train, "reference", "current")},
    )
    runs = [
        (training_no, run_id)
        for training_no, result in comparisons.items()
        for run_id in publish_training(result, warehouse)
    ]

    def rescore(training_no: int, run_id: str) -> DataFrame:
        scored_df = with_probability(
            load_model(spark, get_model_path(warehouse, run_id)),
            comparisons[training_no].test,
        )
        return scored_df.select(F.lit(run_id).alias("run_id"), LABEL, "probability")

    rescored_df = union_all(
        run_concurrently(spark, {run: partial(rescore, *run) for run in runs}).values()
    )
    reloaded_metrics_df = evaluate(rescored_df, ["run_id"]).selectExpr(
        "run_id", "f1 AS reloaded_f1", "roc_auc AS reloaded_auc"
    )
    run_log_df = create_literal_df(spark, runs, "training_no int, run_id string").join(
        warehouse.read(RUN_LOG_TABLE), "run_id"
    )
    report_cols = (
        "n_rows",
        "n_test",
        "f1",
        "roc_auc",
        "reloaded_f1",
        "reloaded_auc",
        "selected",
    )
    in_service = (F.col("run_id") == warehouse.table(SELECTED_MODEL).note()).alias(
        "in_service"
    )
    return run_log_df.join(reloaded_metrics_df, "run_id").select(
        "training_no", "model_name", "run_id", *report_cols, in_service
    )


def _filter_valid(checked: DataFrame) -> DataFrame:
    return checked.filter("status = 'valid'")
