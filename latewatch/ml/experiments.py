"""Standalone model fits and comparisons on exported features, which justify the design of the training job.

Models are fitted on the complete, labelled rows of the 'reference' dataset and evaluated on those of 'current'.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from latewatch.errors import MissingClassError
from latewatch.ml.features import (
    FEATURES,
    LABEL,
    read_export,
    is_complete,
    read_labelled_export,
)
from latewatch.ml.models import (
    CANDIDATES,
    Candidate,
    FitLimits,
    GradientBoosting,
    LogisticBaseline,
    TrainingSet,
    load_model,
    save_model,
    with_probability,
)
from latewatch.ml.splitting import with_folds
from latewatch.ml.training import cross_validate, fit_all, score_with_models
from latewatch.monitoring.metrics import evaluate
from latewatch.operators.frames import create_literal_df
from latewatch.sources.scratch import materialize
from latewatch.sources.warehouse import Warehouse


def fit_on_export(
    spark: SparkSession,
    source: str,
    target: Warehouse,
    candidate: Candidate,
    limits: FitLimits = FitLimits(),
) -> str:
    """Fit ``candidate`` on the exported training rows, save it under its name in ``target``, and return its path."""
    model = candidate.fit(TrainingSet.of(read_labelled_export(spark, source), limits))
    save_model(spark, model, target.path(candidate.name))
    return target.path(candidate.name)


def fit_logistic_baseline(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit the class-balanced logistic baseline on the exported training set and return its coefficients.

    The model is saved as ``baseline_logistic_regression``. If either class is missing, no model is saved and the
    result is empty.
    """
    schema = "term string, coefficient double"
    try:
        model = load_model(
            spark,
            fit_on_export(spark, source, Warehouse(spark, target), LogisticBaseline()),
        )
    except MissingClassError:
        return create_literal_df(spark, [], schema)
    return create_literal_df(
        spark, LogisticBaseline.coefficients(model).items(), schema
    )


def fit_gradient_boosting(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trees: int = GradientBoosting.trees,
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Fit class-balanced boosted trees on the exported training set and score the current rows.

    The model is saved as ``gradient_boosting``. If either class is missing, no model is saved and the result is
    empty. ``max_fit_rows`` caps the training set size using stratified sampling.
    """
    candidate = GradientBoosting(trees=trees)
    limits = FitLimits(max_fit_rows)
    try:
        model = load_model(
            spark,
            fit_on_export(spark, source, Warehouse(spark, target), candidate, limits),
        )
    except MissingClassError:
        return create_literal_df(
            spark, [], f"row_id bigint, {LABEL} int, probability double"
        )
    current_df = read_export(spark, source, "current").filter(is_complete())
    return with_probability(model, current_df).select("row_id", LABEL, "probability")


def cross_validate_models(
    spark: SparkSession, source: str, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Run stratified 5-fold cross-validation to check that the candidates' performance holds across splits."""
    df = read_labelled_export(spark, source).selectExpr("row_id", *FEATURES, LABEL)
    return cross_validate(materialize(with_folds(df, "row_id")), candidates)


def class_weight_comparison(
    spark: SparkSession, source: str, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Compare each candidate with and without class weights.

    An unweighted model can have a good AUC and still miss nearly every late order.
    """
    train_df = read_labelled_export(spark, source)
    test_df = read_labelled_export(spark, source, "current")
    variants = [
        replace(candidate, balanced=balanced)
        for candidate in candidates
        for balanced in (True, False)
    ]
    metrics_df = evaluate(
        score_with_models(fit_all(train_df, variants), test_df),
        ["model_name", "weighted"],
    )
    variant_keys = [(variant.name, variant.balanced) for variant in variants]
    variants_df = create_literal_df(
        spark, variant_keys, "model_name string, weighted boolean"
    )
    report = variants_df.join(
        metrics_df, ["model_name", "weighted"], "left"
    ).selectExpr(
        "model_name",
        "weighted",
        f"{train_df.count()}L AS n_train",
        "n_late + n_on_time AS n_test",
        "n_late AS n_test_late",
        "tp",
        "fp",
        "recall",
        "f1",
        "roc_auc",
    )
    return report.fillna(0, ["n_test", "n_test_late", "tp", "fp", "recall", "f1"])
