"""The training job: fit the candidates, compare them on held-out orders, and publish the best."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.errors import MissingClassError, SourceError, TrainingError
from latewatch.ml.features import CATEGORICAL, FEATURES, LABEL
from latewatch.ml.models import (
    CANDIDATES,
    SELECTED_MODEL,
    Candidate,
    FitLimits,
    TrainingSet,
    save_model,
    with_probability,
)
from latewatch.ml.splitting import NUM_FOLDS, split_dataset
from latewatch.monitoring.metrics import CONFUSION_COLUMNS, RATE_FORMULAS, evaluate
from latewatch.monitoring.run_log import log_run, new_run_id
from latewatch.operators.frames import create_literal_df, union_all
from latewatch.plans.models import load_delivery_mart
from latewatch.session import run_concurrently
from latewatch.sources.scratch import materialize, scratch_scope
from latewatch.sources.warehouse import Warehouse, read_dataset

DRIFT_REFERENCE = "drift_reference"


class ModelComparison(NamedTuple):
    """Fitted candidates, their training and test sets, and a report with one row per candidate."""

    train: DataFrame
    test: DataFrame
    models: dict[Candidate, PipelineModel]
    best: Candidate
    report: DataFrame


def train_delay_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    snapshot: bool = False,
    folds: bool = False,
    candidates: Sequence[Candidate] = CANDIDATES,
    max_fit_rows: int | None = None,
    max_inputs: int = FitLimits.max_inputs,
) -> DataFrame:
    """Train both classifiers on the delivery mart, compare them on held-out orders and save the better one.

    Publishes the model as ``delay_model`` and its training set as ``drift_reference``. Each candidate's
    parameters, metrics and model are tracked in ``model_runs``. With ``snapshot``, ``source`` is the path of a
    training snapshot. ``folds`` adds five-fold cross-validation on the training set. ``max_fit_rows`` caps the
    training rows by stratified sampling; the full test set is always evaluated. The job fails if there are more
    than ``max_inputs`` categorical values.
    """
    mart_df = load_training_data(spark, source, snapshot)
    limits = FitLimits(max_fit_rows, max_inputs)
    return train_and_publish(
        mart_df, Warehouse(spark, target), candidates, folds, limits
    )


def load_training_data(
    spark: SparkSession, source: str, snapshot: bool = False
) -> DataFrame:
    """Load the delivery mart from ``source`` or, if ``snapshot`` is set, the training snapshot at that path."""
    if not snapshot:
        return load_delivery_mart(spark, source)
    snapshot_df = read_dataset(spark, source)
    if missing_cols := [
        name for name in (*FEATURES, LABEL) if name not in snapshot_df.columns
    ]:
        raise SourceError(f"{source} lacks {', '.join(missing_cols)}")
    # CSV schema inference can read digit-only categories as numbers, so cast them to strings.
    return snapshot_df.withColumns(
        {name: F.col(name).cast("string") for name in CATEGORICAL}
    )


@scratch_scope()
def train_and_publish(
    mart: DataFrame,
    target: Warehouse,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: bool = False,
    limits: FitLimits = FitLimits(),
) -> DataFrame:
    """Fit the candidates on 80% of the orders, evaluate them on the rest, and publish the one with the best F1."""
    comparison = compare_candidates(
        materialize(split_dataset(mart)), candidates, folds, limits
    )
    publish_training(comparison, target)
    return comparison.report.drop("parameters")


def compare_candidates(
    rows: DataFrame,
    candidates: Sequence[Candidate],
    folds: bool = False,
    limits: FitLimits = FitLimits(),
) -> ModelComparison:
    """Fit the candidates on the train split of the materialized ``rows`` and evaluate them on the test split.

    Selection uses F1 because the classes are imbalanced: a model that never predicts a delay can still have
    high accuracy and AUC. Ties go to the earlier candidate.
    """
    train_df = rows.filter("split = 'train'")
    test_df = rows.filter("split = 'test'")
    n_rows, late_rate, n_test = rows.selectExpr(
        "count(*)", f"avg({LABEL})", "count_if(split = 'test')"
    ).first()
    if not n_test:
        raise TrainingError(
            f"{n_rows} complete rows are too few to hold any orders out"
        )

    models = fit_all(train_df, candidates, limits)
    metrics_df = evaluate(
        score_with_models(models, test_df), ["model_name"]
    ).selectExpr(
        "model_name",
        f"{n_rows}L AS n_rows",
        f"{late_rate!r}D AS late_rate",
        f"{n_rows - n_test}L AS n_train",
        f"{n_test}L AS n_test",
        *CONFUSION_COLUMNS,
        *RATE_FORMULAS,
        "roc_auc",
    )
    if folds:
        cv_df = (
            cross_validate(train_df, candidates, limits)
            .select("model_name", "cv_auc_mean", "cv_auc_std")
            .distinct()
        )
        metrics_df = metrics_df.join(cv_df, "model_name")
    metrics_by_model = {row.model_name: row for row in metrics_df.collect()}
    best = max(candidates, key=lambda candidate: metrics_by_model[candidate.name].f1)
    report_df = create_literal_df(
        rows.sparkSession,
        [
            (
                *metrics_by_model[c.name],
                c == best,
                json.dumps(asdict(c) | asdict(limits)),
            )
            for c in candidates
        ],
        f"{metrics_df.schema.toNullable().toDDL()}, selected boolean, parameters string",
    )
    return ModelComparison(train_df, test_df, models, best, report_df)


def publish_training(comparison: ModelComparison, target: Warehouse) -> list[str]:
    """Save and log every candidate under a new run id, promote the best to serving, and return the run ids.

    Models are saved before they are logged. The serving model is committed last, with its run id as the commit note.
    """
    spark = target.spark
    run_ids = {candidate: new_run_id() for candidate in comparison.models}
    runs = [
        (candidate.name, run_id, get_model_path(target, run_id))
        for candidate, run_id in run_ids.items()
    ]
    save_tasks = {
        candidate: partial(
            save_model, spark, model, get_model_path(target, run_ids[candidate])
        )
        for candidate, model in comparison.models.items()
    }

    def write_artifacts(folder: str) -> None:
        run_concurrently(
            spark,
            save_tasks
            | {folder: partial(comparison.models[comparison.best].save, folder)},
        )
        runs_df = create_literal_df(
            spark, runs, "model_name string, run_id string, model_path string"
        )
        log_run(target, "training", comparison.report.join(runs_df, "model_name"))
        target.table(DRIFT_REFERENCE).replace(
            comparison.train.selectExpr(*FEATURES, LABEL)
        )

    target.table(SELECTED_MODEL).commit(write_artifacts, note=run_ids[comparison.best])
    return list(run_ids.values())


def get_model_path(target: Warehouse, run_id: str) -> str:
    """Return the model path for a logged run. It can be passed as the ``model`` argument of any job."""
    return target.path(f"models/{run_id}")


def fit_all(
    rows: DataFrame, candidates: Sequence[Candidate], limits: FitLimits = FitLimits()
) -> dict[Candidate, PipelineModel]:
    """Fit the candidates concurrently on a shared training set built from ``rows``."""
    training_set = TrainingSet.of(rows, limits)
    return run_concurrently(
        rows.sparkSession, {c: partial(c.fit, training_set) for c in candidates}
    )


def score_with_models(
    models: Mapping[Candidate, PipelineModel], rows: DataFrame
) -> DataFrame:
    """Score ``rows`` with every model, returning model_name, weighted, is_delayed and probability."""
    return union_all(
        with_probability(model, rows).selectExpr(
            f"'{candidate.name}' AS model_name",
            f"{candidate.balanced} AS weighted",
            LABEL,
            "probability",
        )
        for candidate, model in models.items()
    )


def cross_validate(
    rows: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
    limits: FitLimits = FitLimits(),
) -> DataFrame:
    """Compute each candidate's AUC per ``cv_fold`` of ``rows``, with the mean and standard deviation across folds.

    The encoding and model are fitted on the remaining folds without class weights, which have little effect on AUC.
    The AUC is null if either the validation fold or its training data is missing a class.
    """
    spark = rows.sparkSession
    folds = range(1, NUM_FOLDS + 1)
    unweighted_candidates = [
        replace(candidate, balanced=False) for candidate in candidates
    ]

    def compute_fold_auc(fold: int) -> dict[str, float | None]:
        try:
            models = fit_all(
                rows.filter(f"cv_fold <> {fold}"), unweighted_candidates, limits
            )
        except MissingClassError:
            return {}
        scored_df = score_with_models(models, rows.filter(f"cv_fold = {fold}"))
        return dict(
            evaluate(scored_df, ["model_name"])
            .select("model_name", "roc_auc")
            .collect()
        )

    auc_by_fold = run_concurrently(
        spark, {fold: partial(compute_fold_auc, fold) for fold in folds}
    )
    fold_counts = {
        fold: counts
        for fold, *counts in rows.groupBy("cv_fold")
        .agg(F.count("*"), F.sum(LABEL))
        .collect()
    }
    results = [
        (
            candidate.name,
            fold,
            *fold_counts.get(fold, (0, 0)),
            auc_by_fold[fold].get(candidate.name),
        )
        for candidate in candidates
        for fold in folds
    ]
    report_df = create_literal_df(
        spark,
        results,
        "model_name string, fold int, n_rows bigint, n_late bigint, roc_auc double",
    )
    model_window = Window.partitionBy("model_name")
    return report_df.withColumns(
        {
            "cv_auc_mean": F.avg("roc_auc").over(model_window),
            "cv_auc_std": F.stddev_pop("roc_auc").over(model_window),
        }
    )
