"""Tests for data splitting, model fitting and selection. Pipeline tests use few trees; quality tests use all."""

from __future__ import annotations

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from latewatch.errors import MissingClassError, MissingTableError, TrainingError
from latewatch.ml import experiments, release, training
from latewatch.ml.encoding import encode, feature_encoder_fit
from latewatch.ml.features import FEATURES, LABEL, read_export, read_labelled_export
from latewatch.ml.models import (
    FitLimits,
    GradientBoosting,
    LogisticBaseline,
    TrainingSet,
    load_model,
    save_model,
    with_probability,
)
from latewatch.ml.scoring import score_requests_batch
from latewatch.ml.splitting import assign_order_splits, split_training_orders
from latewatch.monitoring.fairness import fairness_report
from latewatch.plans.snapshots import snapshot_training
from latewatch.sources.warehouse import Warehouse
from tests import marketplace
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_query,
    pairwise_auc,
    run_query,
)
from tests.exact_baseline import ExactBaseline

QUICK_CANDIDATES = (LogisticBaseline(), GradientBoosting(trees=3))


@pytest.fixture(scope="module")
def trained(spark, large_data, tmp_path_factory):
    """Train the default candidates and return the report rows by model name and the output warehouse."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("trained"))
    report_df = training.train_delay_model(spark, large_data, warehouse.location)
    return {metrics.model_name: metrics for metrics in report_df.collect()}, warehouse


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "medium_data"), ("strained", "awkward_data")]
)
def test_split_is_grouped_by_order_and_exactly_stratified(request, session, data):
    data_dir = request.getfixturevalue(data)
    orders = split_training_orders(request.getfixturevalue(session), data_dir).collect()
    expected = run_query(
        data_dir,
        "SELECT order_id, max(is_delayed), count(*) FROM ${trainable_rows} GROUP BY order_id",
    )
    assert_same_rows([row[:3] for row in orders], [row.values() for row in expected])
    assert all((row.split == "test") == (row.cv_fold is None) for row in orders)
    for label in (0, 1):
        fold_counts = Counter(row.cv_fold for row in orders if row.is_delayed == label)
        assert abs(fold_counts[None] - 0.2 * fold_counts.total()) < 1
        assert np.ptp([fold_counts[fold] for fold in range(1, 6)]) <= 1


def test_split_depends_on_seed_but_not_on_partitioning(spark, strained):
    def collect_splits(session, n_partitions: int, seed: int) -> set:
        orders_df = session.range(1000).selectExpr(
            "string(id) AS order_id", "int(id % 9 = 0) AS is_delayed"
        )
        return set(
            assign_order_splits(orders_df.repartition(n_partitions), seed).collect()
        )

    baseline_splits = collect_splits(spark, 1, seed=42)
    assert (
        baseline_splits
        == collect_splits(strained, 5, seed=42)
        != collect_splits(spark, 1, seed=43)
    )
    assert np.mean(
        [int(row.order_id) for row in baseline_splits if row.split == "test"]
    ) == pytest.approx(500, abs=60)


def test_saved_encoding_reproduces_feature_matrix(spark, small_data, tmp_path):
    feature_encoder_fit(spark, small_data, str(tmp_path))
    features_df = (
        Warehouse(spark, small_data).read("feature_exports").select("row_id", *FEATURES)
    )
    assert_matches_reference(
        encode(features_df, Warehouse(spark, tmp_path).read("feature_encoding")),
        small_data,
        "feature_matrix",
    )


@pytest.mark.parametrize("data", ["small_data", "large_data", "awkward_data"])
def test_baseline_converges_to_optimum(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference_model = ExactBaseline(data_dir)
    coefficients = dict(experiments.fit_logistic_baseline(spark, data_dir).collect())
    assert sorted(coefficients) == sorted(reference_model.terms)
    loss = reference_model.objective(
        np.array([coefficients[term] for term in reference_model.terms])
    )
    assert loss == pytest.approx(
        reference_model.objective(reference_model.optimum), rel=1e-5
    )


def test_both_candidates_meet_quality_thresholds_on_test_set(large_data, trained):
    report, _ = trained
    (expected,) = run_query(
        large_data,
        "SELECT count(*) AS n_rows, avg(is_delayed) AS late_rate FROM ${trainable_rows}",
    )
    for metrics in report.values():
        assert (metrics.n_rows, metrics.late_rate) == (
            expected["n_rows"],
            pytest.approx(expected["late_rate"]),
        )
        assert (
            metrics.tp + metrics.fp + metrics.fn + metrics.tn
            == metrics.n_test
            == metrics.n_rows - metrics.n_train
        )
        assert metrics.recall >= 0.5
        assert metrics.selected == (
            metrics.f1 == max(row.f1 for row in report.values())
        )
    assert report["baseline_logistic_regression"].roc_auc >= 0.64
    assert report["gradient_boosting"].roc_auc >= 0.72


def test_training_writes_run_log_and_drift_reference(trained):
    report, warehouse = trained
    runs_by_model = {
        run.model_name: run for run in warehouse.read("model_runs").collect()
    }
    assert {name: run.f1 for name, run in runs_by_model.items()} == {
        name: metrics.f1 for name, metrics in report.items()
    }
    parameters = json.loads(runs_by_model["gradient_boosting"].parameters)
    assert (parameters["trees"], parameters["depth"], parameters["learning_rate"]) == (
        200,
        3,
        0.05,
    )
    reference_df = warehouse.read("drift_reference")
    assert (reference_df.columns, reference_df.count()) == (
        [*FEATURES, LABEL],
        report["gradient_boosting"].n_train,
    )


def test_fairness_report_rebuilds_test_set_and_logs_flagged_states(
    spark, large_data, trained, caplog
):
    report, warehouse = trained
    (best_metrics,) = [metrics for metrics in report.values() if metrics.selected]
    states = sorted(
        fairness_report(spark, large_data, target=warehouse.location).collect()
    )
    assert sorted(warehouse.read("fairness_alert").collect()) == [
        state for state in states if state.flagged
    ]
    assert {state[-4:] for state in states} == {
        (
            best_metrics.n_test,
            best_metrics.recall,
            best_metrics.precision,
            best_metrics.f1,
        )
    }
    assert [state.position for state in states] == list(range(1, len(states) + 1))
    assert states == sorted(
        states, key=lambda state: (state.recall, state.customer_state)
    )
    for state in states:
        assert state.n_rows >= 30
        assert (
            state.flagged
            == (state.recall < 0.7 * best_metrics.recall)
            == (f"{state.customer_state} (" in caplog.text)
        )


def test_fairness_report_raises_when_model_is_missing(spark, small_data, tmp_path):
    with pytest.raises(MissingTableError, match="no model"):
        fairness_report(spark, small_data, str(tmp_path / "delay_model"))


def test_trains_on_snapshot_with_cross_validation(spark, tmp_path):
    source = marketplace.write(tmp_path, marketplace.generate_clean_tables())
    snapshot_training(spark, source, source)
    (metrics,) = training.train_delay_model(
        spark,
        f"{source}/snapshot_training",
        snapshot=True,
        folds=True,
        candidates=[LogisticBaseline()],
    ).collect()
    assert (metrics.n_rows, metrics.n_test) == (200, 40)
    assert metrics.cv_auc_mean > 0.8


@pytest.mark.parametrize(
    "candidate", QUICK_CANDIDATES, ids=lambda candidate: candidate.name
)
def test_reloaded_model_predicts_same_probabilities(
    spark, awkward_data, tmp_path, candidate
):
    fitted_model = candidate.fit(
        TrainingSet.of(read_labelled_export(spark, awkward_data))
    )
    save_model(spark, fitted_model, str(tmp_path))
    current_df = read_export(spark, awkward_data, "current")
    expected_df, actual_df = (
        with_probability(model, current_df)
        for model in (fitted_model, load_model(spark, str(tmp_path)))
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_boosting_scores_all_complete_rows_including_unseen_values(
    spark, awkward_data, tmp_path
):
    scored_rows = experiments.fit_gradient_boosting(
        spark, awkward_data, str(tmp_path), trees=3
    ).collect()
    expected = run_query(
        awkward_data,
        "SELECT row_id, is_delayed FROM ${complete_exports} WHERE dataset = 'current'",
    )
    assert_same_rows(
        [row[:2] for row in scored_rows], [row.values() for row in expected]
    )
    assert all(0 <= row.probability <= 1 for row in scored_rows)
    assert Warehouse(spark, tmp_path).names() == ["gradient_boosting"]


@pytest.mark.parametrize(
    "job", [experiments.fit_logistic_baseline, experiments.fit_gradient_boosting]
)
def test_single_class_input_produces_no_model_or_rows(spark, tmp_path, job):
    non_delayed_rows = [
        row
        for row in marketplace.generate_edge_case_tables()["feature_exports"]
        if row[LABEL] != 1
    ]
    assert job(
        spark,
        marketplace.write(tmp_path, {"feature_exports": non_delayed_rows}),
        f"{tmp_path}/models",
    ).isEmpty()
    assert not (tmp_path / "models").exists()


def test_cross_validation_uses_same_stratified_folds_for_all_candidates(
    spark, medium_data
):
    folds = sorted(
        experiments.cross_validate_models(
            spark, medium_data, QUICK_CANDIDATES
        ).collect()
    )
    (expected_counts,) = run_query(
        medium_data,
        "SELECT count(*), sum(is_delayed) FROM ${complete_exports} WHERE is_training",
    )
    assert [fold[1:4] for fold in folds[:5]] == [fold[1:4] for fold in folds[5:]]
    for model_folds in (folds[:5], folds[5:]):
        n_rows, n_late, auc_scores = np.array(
            [(fold.n_rows, fold.n_late, fold.roc_auc) for fold in model_folds]
        ).T
        assert [n_rows.sum(), n_late.sum()] == list(expected_counts.values())
        assert np.ptp(n_late) <= 1 and np.ptp(n_rows - n_late) <= 1
        assert (model_folds[0].cv_auc_mean, model_folds[0].cv_auc_std) == pytest.approx(
            (auc_scores.mean(), auc_scores.std())
        )


def test_unweighted_baseline_has_similar_auc_but_low_recall(spark, large_data):
    comparison_df = experiments.class_weight_comparison(
        spark, large_data, [LogisticBaseline()]
    )
    unweighted, weighted = comparison_df.orderBy("weighted").collect()
    test_rows = run_query(
        large_data,
        "SELECT * FROM ${complete_exports} WHERE dataset = 'current' AND is_delayed IN (0, 1)",
    )
    labelled_scores = list(
        zip(
            (row[LABEL] for row in test_rows),
            ExactBaseline(large_data).probabilities(test_rows),
        )
    )
    assert (weighted.n_test, weighted.roc_auc) == (
        len(test_rows),
        pytest.approx(pairwise_auc(labelled_scores), abs=1e-3),
    )
    assert unweighted.recall <= 0.2 and weighted.recall >= 0.5
    assert unweighted.roc_auc == pytest.approx(weighted.roc_auc, abs=0.04)


def test_boosting_meets_quality_thresholds_across_experiments(spark, large_data):
    jobs = (
        experiments.fit_gradient_boosting,
        experiments.cross_validate_models,
        experiments.class_weight_comparison,
    )
    with ThreadPoolExecutor() as pool:
        scored_rows, folds, variants = pool.map(
            lambda job: sorted(job(spark, large_data).collect()), jobs
        )

    labelled_scores = [row[1:] for row in scored_rows if row.is_delayed in (0, 1)]
    assert pairwise_auc(labelled_scores) >= 0.72
    assert (
        np.mean([probability >= 0.5 for label, probability in labelled_scores if label])
        >= 0.5
    )
    min_auc = {"baseline_logistic_regression": 0.66, "gradient_boosting": 0.73}
    assert len(folds) == 10
    assert all(
        fold.cv_auc_mean >= min_auc[fold.model_name] and fold.cv_auc_std <= 0.04
        for fold in folds
    )
    for unweighted, weighted in (variants[:2], variants[2:]):
        assert unweighted.recall <= 0.2 and weighted.recall >= 0.5
        assert (
            min(unweighted.roc_auc, weighted.roc_auc) >= 0.64
            and abs(unweighted.roc_auc - weighted.roc_auc) <= 0.04
        )


def test_boosting_fits_when_each_training_row_has_unique_category(spark, tmp_path):
    rows = [
        {
            **marketplace.VALID_REQUEST,
            "row_id": n,
            "primary_product_category": f"kind_{n % 20}",
            LABEL: n % 2,
        }
        | {"dataset": "reference" if n < 20 else "current"}
        for n in range(40)
    ]
    scored_df = experiments.fit_gradient_boosting(
        spark, marketplace.write(tmp_path, {"feature_exports": rows}), trees=3
    )
    assert [round(row.probability) for row in sorted(scored_df.collect())] == [
        0,
        1,
    ] * 10


def test_fit_limits_cap_training_set_but_not_test_set(spark, medium_data):
    labelled_df = read_labelled_export(spark, medium_data)
    full_set = TrainingSet.of(labelled_df)
    sampled_set = TrainingSet.of(labelled_df, FitLimits(max_rows=500))
    assert (
        sampled_set.size == 500
        and abs(
            sampled_set.class_sizes[1] - 500 * full_set.class_sizes[1] / full_set.size
        )
        < 1
    )
    metrics = training.train_delay_model(
        spark, medium_data, candidates=[LogisticBaseline()], max_fit_rows=99
    ).first()
    assert metrics.tp + metrics.fp + metrics.fn + metrics.tn == metrics.n_test > 500
    with pytest.raises(TrainingError, match="max_inputs"):
        TrainingSet.of(labelled_df, FitLimits(max_inputs=20))


def test_scoring_defaults_to_saved_model_and_predictions_vary_by_state(
    spark, large_data, trained
):
    scored_rows = score_requests_batch(spark, large_data, trained[1].location).collect()
    state_by_request = {
        row["request_id"]: row["customer_state"]
        for row in run_reference_query(large_data, "validate_requests")
    }
    rj_predictions, sp_predictions = (
        [
            row.is_delayed_prediction
            for row in scored_rows
            if row.status == "valid" and state_by_request[row.request_id] == state
        ]
        for state in ("RJ", "SP")
    )
    assert np.mean(rj_predictions) >= np.mean(sp_predictions) + 0.15


def test_release_fits_once_and_joins_predictions_fairness_and_drift(
    spark, medium_data, tmp_path, monkeypatch
):
    fit_calls, original_fit_all = [], training.fit_all
    monkeypatch.setattr(
        training,
        "fit_all",
        lambda *args: fit_calls.append(1) or original_fit_all(*args),
    )
    warehouse = Warehouse(spark, tmp_path)
    rows = release.release_delay_model(
        spark, medium_data, warehouse.location, QUICK_CANDIDATES
    ).collect()
    fairness_rows = fairness_report(
        spark, medium_data, target=warehouse.location
    ).collect()
    fairness_by_state = {
        row.customer_state: (row.n_rows, row.recall, row.flagged)
        for row in fairness_rows
    }
    state_by_request = {
        row["request_id"]: row["customer_state"]
        for row in run_reference_query(medium_data, "validate_requests")
    }
    counts = Counter()
    for request_id, _, is_late, risk_level in warehouse.read(
        "scored_requests"
    ).collect():
        counts.update(
            (state_by_request[request_id], bucket)
            for bucket in ("all", risk_level, is_late)
        )
    model_name = warehouse.read("model_runs").filter("selected").first().model_name
    drift_df = warehouse.read("drift_report")
    expected = [
        (
            state,
            model_name,
            *(
                counts[state, bucket]
                for bucket in ("all", "baixo", "medio", "alto", True)
            ),
        )
        + fairness_by_state.get(state, (None, None, True))
        for state in {state for state, _ in counts}
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {row.dataset_drift for row in rows} == {drift_df.first().dataset_drift}
    assert (len(fit_calls), drift_df.count()) == (1, 11)


def test_release_builds_mart_and_parses_requests_once(spark, small_data, monkeypatch):
    read_counts = Counter()
    original_read = Warehouse.read

    def spy_on_read(warehouse, name, *args, **kwargs):
        read_counts[name] += 1
        return original_read(warehouse, name, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "read", spy_on_read)
    training.load_training_data(spark, small_data)
    reads_per_mart_build = read_counts.pop("raw_order_items")
    assert release.release_delay_model(
        spark, small_data, candidates=[LogisticBaseline()]
    ).collect()
    assert (read_counts["raw_order_items"], read_counts["score_requests"]) == (
        reads_per_mart_build,
        1,
    )


def test_all_runs_are_reloadable_and_failed_training_preserves_serving_model(
    spark, awkward_data, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "history")
    runs = sorted(
        release.model_run_history(
            spark, awkward_data, warehouse.location, QUICK_CANDIDATES
        ).collect()
    )
    assert [run[:2] for run in runs] == [
        (training_no, candidate.name)
        for training_no in (1, 2)
        for candidate in QUICK_CANDIDATES
    ]
    labelled_rows = run_query(
        awkward_data, "SELECT * FROM ${complete_exports} WHERE is_delayed IN (0, 1)"
    )
    for run in runs:
        class_counts = Counter(
            row[LABEL]
            for row in labelled_rows
            if row["is_training"] or run.training_no == 2
        )
        assert (run.n_rows, run.n_test) == (
            class_counts.total(),
            sum(round(count / 5) for count in class_counts.values()),
        )
        assert (run.reloaded_f1, run.reloaded_auc) == (run.f1, run.roc_auc)
        assert run.in_service == (run.selected and run.training_no == 2)
    assert (
        len({run.run_id for run in runs}) == 4
        and sum(run.selected for run in runs) == 2
    )

    non_delayed_rows = [
        row
        for row in marketplace.generate_edge_case_tables()["feature_exports"]
        if row[LABEL] != 1
    ]
    with pytest.raises(MissingClassError):
        release.model_run_history(
            spark,
            marketplace.write(tmp_path, {"feature_exports": non_delayed_rows}),
            warehouse.location,
        )
    assert [warehouse.table("delay_model").note()] == [
        run.run_id for run in runs if run.in_service
    ]
    assert warehouse.read("model_runs").count() == 4
