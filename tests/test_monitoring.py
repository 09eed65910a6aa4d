"""Tests for the error bounds of approximate metrics and for monitoring alerts."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from latewatch.monitoring import drift, performance
from latewatch.monitoring.fairness import audit_recall_by_segment
from latewatch.monitoring.metrics import evaluate
from latewatch.operators.frames import create_literal_df
from latewatch.reports.cohorts import build_activity_sketches, approx_cohort_activity
from latewatch.reports.exploration import approx_mart_percentiles
from latewatch.sources.warehouse import Warehouse
from tests import marketplace
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    pairwise_auc,
    run_query,
)
from tests.marketplace import make_row


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


def assert_auc_estimates_are_close(spark, source_dir: str) -> None:
    scores_by_period = defaultdict(list)
    for row in run_reference_query(source_dir, "scored_rows"):
        for period in (f"{row['scored_at']:%Y-%m}", "all"):
            scores_by_period[row["model_name"], period].append(
                (row["is_delayed"], row["probability"])
            )
    estimates = performance.approx_roc_auc_by_month(spark, source_dir).collect()
    assert sorted(estimate[:2] for estimate in estimates) == sorted(scores_by_period)
    for model_name, period, n_late, n_on_time, estimate in estimates:
        labels = [label for label, _ in scores_by_period[model_name, period]]
        assert (n_late, n_on_time) == (labels.count(1), labels.count(0))
        assert estimate == pytest.approx(
            pairwise_auc(scores_by_period[model_name, period]), abs=0.002
        )


def test_approx_auc_is_within_tolerance(spark, any_data):
    assert_auc_estimates_are_close(spark, any_data)


def test_approx_auc_is_within_tolerance_for_near_zero_scores(spark, tmp_path):
    rng = np.random.default_rng(4)
    labels = (rng.random(20_000) < 0.1).astype(int)
    probabilities = np.where(
        rng.random(20_000) < 1 / 3, 1e-30, 10.0 ** (rng.normal(-30, 2, 20_000) + labels)
    )
    tables = {
        "feature_exports": [
            make_row("feature_exports", n, is_delayed=label)
            for n, label in enumerate(labels)
        ],
        "model_scores": [
            make_row("model_scores", n, n, "shy", datetime(2024, 7, 1), p)
            for n, p in enumerate(probabilities)
        ],
    }
    assert_auc_estimates_are_close(spark, marketplace.write(tmp_path, tables, files=3))


def test_approx_drift_is_within_tolerance(spark, any_data):
    query = "WITH cells AS (SELECT 0 AS part, * FROM ${export_cells}) SELECT * FROM ${distances}"
    exact = {row["column_name"]: row for row in run_query(any_data, query)}
    estimates = drift.approx_drift_numeric(spark, any_data).collect()
    assert len(estimates) == 7
    for name, n_reference, n_current, score, drifted in estimates:
        exact_score = exact[name]["wasserstein"]
        assert (n_reference, n_current) == (
            exact[name]["n_reference"],
            exact[name]["n_current"],
        )
        assert score == pytest.approx(
            exact_score, abs=0.003 + 0.001 * (exact_score or 0)
        )
        assert drifted == ((score or 0) > 0.1)


def test_approx_percentiles_are_within_rank_error_bound(spark, any_data):
    columns = run_query(
        any_data,
        "SELECT column_name, list(value) AS cells FROM ${mart_numbers} GROUP BY column_name",
    )
    values = {
        row["column_name"]: np.array(
            [value for value in row["cells"] if value is not None]
        )
        for row in columns
    }
    estimates = approx_mart_percentiles(spark, any_data).collect()
    assert len(estimates) == 32
    for name, percentile, n, estimate in estimates:
        assert n == len(values[name]) and (estimate is None) == (n == 0)
        if n:
            assert (values[name] < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
            assert (values[name] <= estimate).sum() >= (
                percentile / 100 - 0.001
            ) * n - 1


def test_sketches_count_small_cohorts_exactly(spark, any_data):
    exact_query = "SELECT * EXCLUDE (revenue, cumulative_revenue) FROM ${customer_ltv_cohort} WHERE month_number IS NOT NULL"
    estimates_df = approx_cohort_activity(spark, any_data).drop("n_rows")
    assert_same_rows(
        estimates_df.collect(),
        [row.values() for row in run_query(any_data, exact_query)],
    )


def test_large_cohort_sketches_are_within_tolerance_and_ignore_duplicates(spark):
    orders_df = spark.range(100_000).selectExpr(
        "string(id) AS customer_id",
        "TIMESTAMP_NTZ '2024-01-05' AS order_purchase_timestamp",
    )
    baseline, with_duplicates = (
        build_activity_sketches(df)
        .selectExpr("cohort_month", "theta_sketch_estimate(customers)")
        .first()
        for df in (orders_df, orders_df.union(orders_df).repartition(7))
    )
    assert (
        tuple(baseline)
        == tuple(with_duplicates)
        == (date(2024, 1, 1), pytest.approx(100_000, rel=0.03))
    )


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    predictions = [
        (1, 0.9),
        (1, 0.5),
        (1, 0.5),
        (0, 0.5),
        (0, 0.1),
        (0, 0.95),
        (1, 0.0),
    ]
    metrics = evaluate(
        create_literal_df(spark, predictions, "is_delayed int, probability double"), []
    ).first()
    assert metrics.roc_auc == pytest.approx(5 / 12) == pairwise_auc(predictions)
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (3, 2, 1, 1)


def test_recall_at_threshold_is_not_flagged(spark):
    # Overall recall is 0.5, so the threshold is 35 true positives out of 100.
    true_positives = {"on_limit": 35, "below": 34, "good": 81}
    predictions = [
        (state, 1, float(n < true_positives[state]))
        for state in true_positives
        for n in range(100)
    ]
    predictions += [("never_late", 0, 0.0)] * 30 + [("small", 0, 0.0)] * 29
    audit_df = audit_recall_by_segment(
        create_literal_df(
            spark, predictions, "state string, is_delayed int, probability double"
        ),
        ["state"],
    )
    assert_same_rows(
        audit_df.select("position", "value", "flagged").collect(),
        [
            (1, "never_late", True),
            (2, "below", True),
            (3, "on_limit", False),
            (4, "good", False),
        ],
    )


def test_drift_between_files_compares_shared_columns(spark, tmp_path, caplog):
    def write_csv(name: str, header: str, shift: int) -> str:
        (tmp_path / name).write_text(
            "\n".join([header, *(f"{n + shift},{n % 2},x" for n in range(100))])
        )
        return str(tmp_path / name)

    reference_path = write_csv("old.csv", "unit.price,flag,only_old", 0)
    current_path = write_csv("new.csv", "unit.price,flag,only_new", 10)
    drift.drift_between_files(spark, reference_path, current_path, str(tmp_path))
    assert_same_rows(
        Warehouse(spark, tmp_path).read("drift_report").collect(),
        [
            (
                "unit.price",
                "wasserstein",
                100,
                100,
                10 / np.arange(100).std(),
                True,
                True,
            ),
            ("flag", "jensen_shannon", 100, 100, 0.0, False, True),
        ],
    )
    assert "has drifted in unit.price" in caplog.text
    # With only 100 rows, this shift is not statistically significant.
    assert_same_rows(
        drift.drift_between_files(
            spark, reference_path, current_path, small_samples=True
        ).collect(),
        [
            ("unit.price", "kolmogorov_smirnov", 0.1, 0.699374199131, False, False),
            ("flag", "chi_square", 0.0, 1.0, False, False),
        ],
    )


def test_model_selection_appends_to_run_log(spark, small_data, tmp_path):
    for _ in range(2):
        performance.select_best_model(spark, small_data, str(tmp_path))
    runs_df = (
        Warehouse(spark, tmp_path)
        .read("model_runs")
        .groupBy("run_id", "selected")
        .count()
    )
    assert_same_rows(runs_df.drop("run_id").collect(), [(True, 1), (False, 2)] * 2)
