"""Tests for request validation and scoring. The malformed request bodies are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from latewatch.errors import MissingTableError, SettingError
from latewatch.ml import first_runs, scoring
from latewatch.ml.experiments import fit_logistic_baseline
from latewatch.ml.features import FEATURES
from latewatch.ml.release import drift_of_requests
from latewatch.ml.requests import validate
from latewatch.ml.what_if import what_if_promised_days
from latewatch.monitoring.fairness import fairness_report
from latewatch.operators.frames import create_literal_df
from latewatch.sources.warehouse import Warehouse
from latewatch.streaming.requests import stream_score_requests
from latewatch.streaming.runner import Pace
from tests.comparing import assert_same_rows, run_reference_query, run_query
from tests.exact_baseline import ExactBaseline
from tests.marketplace import VALID_REQUEST, build_request_body
from tests.stopping import stopped_before_commit

VALID_BODY = build_request_body()
TYPICAL_ORDER = {
    "estimated_delivery_days": 15,
    "order_total_value": 150,
    "avg_freight_value": 25,
    "n_items": 1,
    "payment_installments": 3,
    "purchase_day_of_week": 3,
}


def with_member(member: str) -> str:
    """Return the valid request body with the given JSON member appended verbatim."""
    return f"{VALID_BODY[:-1]}, {member}}}"


ERRORS_BY_BODY = {
    VALID_BODY: None,
    f" \n{json.dumps(dict(reversed(VALID_REQUEST.items())), indent=2)}\t": None,
    build_request_body(
        n_items="3.0", order_total_value="-1e2", payment_type="", customer_state="35"
    ): None,
    build_request_body(
        extra={"n_items": "x", "deep": [[{}]]},
        malformed="no",
        members=1,
        note="é" * 100_000,
    ): None,
    with_member(
        '"purchase_month": 13, "purchase_month": 12, "x": {"a": 1, "a": 2}'
    ): None,
    with_member('"N_ITEMS": "x"'): None,
    with_member(
        f'"deep": {"[" * 1100}{"]" * 1100}, "long": {"7" * 1200}, "{"n" * 60_000}": 1'
    ): None,
    with_member(
        '"n_items": 0.0300e2, "payment_installments": 400e-2, "purchase_day_of_week": -0.0e-400'
    ): None,
    with_member('"x": "a\\": 1.0001, \\"b", "order_total_value": 1.0005'): None,
    with_member(
        '"n_items": 1e-400, "purchase_month": 3.00000000000000000001'
    ): "n_items,purchase_month",
    with_member(
        '"n_items": "2.99999999999999999999", "payment_type": 1.0001'
    ): "n_items,payment_type",
    with_member('"purchase_month": 13'): "purchase_month",
    with_member('"payment_type": null'): "payment_type",
    with_member('"payment_type": {"a": 1, "a": 2}'): "payment_type",
    with_member('"order_total_value": 1e999'): "order_total_value",
    with_member('"n_\\u0069tems": 2.5'): "n_items",
    build_request_body(
        n_items=2**31, avg_freight_value=" 1"
    ): "avg_freight_value,n_items",
    build_request_body(
        n_items=True, avg_freight_value="NaN"
    ): "avg_freight_value,n_items",
    build_request_body(
        purchase_day_of_week=7, customer_state=35
    ): "customer_state,purchase_day_of_week",
    build_request_body(
        payment_type=["boleto"], payment_installments="01"
    ): "payment_installments,payment_type",
    json.dumps({"order": VALID_REQUEST}): ",".join(sorted(FEATURES)),
    "{}": ",".join(sorted(FEATURES)),
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY.replace('"', "'"),
        ],
        "body",
    ),
    **dict.fromkeys(
        [
            VALID_BODY + suffix
            for suffix in ("x", "}", "]", VALID_BODY, f",{VALID_BODY}", ', "a": 1')
        ],
        "body",
    ),
    **dict.fromkeys(
        map(
            with_member,
            ["", '"x": NaN', '"x": 01', '"x": "a\nb"', '"x": "\\q"', "x: 1"],
        ),
        "body",
    ),
    **dict.fromkeys(
        map(with_member, ['"x": 01.0001', '"x": 1.0001.5', f'"{"n" * 60_000}\\q": 1']),
        "body",
    ),
}


@pytest.fixture(scope="module")
def model(spark, medium_data, tmp_path_factory) -> str:
    target = tmp_path_factory.mktemp("model")
    fit_logistic_baseline(spark, medium_data, str(target))
    return str(target / "baseline_logistic_regression")


@pytest.fixture(scope="module")
def exact(medium_data) -> ExactBaseline:
    return ExactBaseline(medium_data)


def test_validation_reports_expected_errors(spark):
    validated_rows = validate(
        create_literal_df(spark, [(body,) for body in ERRORS_BY_BODY], "body string")
    ).collect()
    assert {
        request.body: request.errors for request in validated_rows
    } == ERRORS_BY_BODY
    assert all(
        (request.status == "valid") == (request.errors is None)
        for request in validated_rows
    )


def test_scores_valid_requests_and_quarantines_invalid_ones(
    spark, medium_data, model, exact, tmp_path
):
    for _ in range(2):
        results = scoring.score_requests_batch(
            spark, medium_data, str(tmp_path), model
        ).collect()
    reference_rows = run_reference_query(medium_data, "validate_requests")
    assert_same_rows(
        [row[:3] for row in results], [list(row.values())[:3] for row in reference_rows]
    )
    scores_by_id = {row.request_id: row.delay_probability for row in results}
    valid_rows = [row for row in reference_rows if row["status"] == "valid"]
    assert [scores_by_id.pop(row["request_id"]) for row in valid_rows] == pytest.approx(
        exact.probabilities(valid_rows), abs=0.002
    )
    assert set(scores_by_id.values()) == {None}
    bodies_by_id = {
        row["request_id"]: row["body"]
        for row in run_query(medium_data, "SELECT * FROM score_requests")
    }
    quarantined_df = (
        Warehouse(spark, tmp_path)
        .read("quarantined_requests")
        .select("request_id", "body")
    )
    assert_same_rows(
        quarantined_df.collect(),
        [(request_id, bodies_by_id[request_id]) for request_id in scores_by_id],
    )


def test_restarted_stream_matches_batch_scoring(spark, awkward_data, model, tmp_path):
    args = (spark, awkward_data, str(tmp_path), model, Pace(files_per_batch=1))
    with stopped_before_commit("live_scored_requests", after=1):
        stream_score_requests(*args)
    batch_df = scoring.score_requests_batch(spark, awkward_data, model=model)
    assert_same_rows(stream_score_requests(*args).collect(), batch_df.collect())


@pytest.mark.parametrize("job", [scoring.score_requests_batch, stream_score_requests])
def test_missing_model_raises_without_writing_output(spark, small_data, tmp_path, job):
    with pytest.raises(MissingTableError, match="no model"):
        job(spark, small_data, str(tmp_path / "target"), str(tmp_path / "model"))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_requests_batch,
        stream_score_requests,
        fairness_report,
        drift_of_requests,
    ],
)
def test_missing_training_artifacts_raise_without_fitting_fallback(
    spark, small_data, tmp_path, job
):
    with pytest.raises(MissingTableError, match="no model|no table drift_reference"):
        job(spark, small_data, target=str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "medium_data"), ("strained", "awkward_data")]
)
def test_open_order_score_is_max_candidate_probability(
    request, session, data, model, exact
):
    data_dir = request.getfixturevalue(data)
    candidate_rows = run_query(
        data_dir,
        """
        SELECT
            *,
            epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400 AS estimated_delivery_days,
            month(order_purchase_timestamp) AS purchase_month,
            dayofweek(order_purchase_timestamp) AS purchase_day_of_week
        FROM ${stg_orders}
        LEFT JOIN ${order_item_summary} USING (order_id)
        LEFT JOIN ${stg_order_payments} USING (order_id)
        LEFT JOIN ${stg_customers} USING (customer_id)
        WHERE order_id IS NOT NULL AND order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
        """,
    )
    scores_by_order = defaultdict(list)
    for row in candidate_rows:
        is_complete = all(row[name] is not None for name in FEATURES)
        scores_by_order[row["order_id"]].extend(
            exact.probabilities([row]) if is_complete else []
        )
    scored_rows = scoring.score_open_orders(
        request.getfixturevalue(session), data_dir, model
    ).collect()
    assert sorted(row.order_id for row in scored_rows) == sorted(scores_by_order)
    for order_id, n_candidates, probability, risk_level in scored_rows:
        assert n_candidates == len(scores_by_order[order_id])
        assert probability == pytest.approx(
            max(scores_by_order[order_id], default=None), abs=0.002
        )
        assert (risk_level is None) == (n_candidates == 0)


def test_scenario_grid_covers_all_input_combinations(spark, medium_data, exact):
    grid = first_runs.fit_and_score_scenarios(spark, medium_data).collect()
    top_categories_sql = """
        SELECT primary_product_category AS name FROM ${complete_exports} WHERE is_training
        GROUP BY name ORDER BY count(*) DESC, name LIMIT 4
    """
    combinations = product(
        range(1, 13),
        ["SP", "RJ", "MG", "BA", "PA", "AM", "RS"],
        ["SP", "RJ", "MG", "SC", "PR"],
        [row["name"] for row in run_query(medium_data, top_categories_sql)],
        ["credit_card", "boleto", "voucher", "debit_card"],
    )
    assert sorted(row[:5] for row in grid) == sorted(combinations) and len(grid) == 6720
    assert scoring.BASELINE_ORDER == TYPICAL_ORDER
    expected = exact.probabilities([{**TYPICAL_ORDER, **row.asDict()} for row in grid])
    assert (
        np.abs(np.array([row.delay_probability for row in grid]) - expected).max()
        < 0.002
    )


def test_scenario_grid_accepts_custom_parameters(spark, tmp_path, model, exact):
    grid_params = {
        "months": [2, 11],
        "customer_states": ["unseen"],
        "seller_states": ["SP"],
        "categories": ["new"],
    }
    grid = scoring.score_scenario_grid(
        spark, str(tmp_path), model, order={"n_items": 5}, **grid_params
    ).collect()
    expected = exact.probabilities(
        [{**TYPICAL_ORDER, "n_items": 5, **row.asDict()} for row in grid]
    )
    assert len(grid) == 8
    assert [row.delay_probability for row in grid] == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize(
    "changes",
    [{}, {"n_items": 9, "order_total_value": 999.5}],
    ids=["as sent", "changed"],
)
def test_risk_by_promised_days_matches_per_request_scoring(
    spark, medium_data, model, exact, changes
):
    requests_by_state = defaultdict(list)
    for request in run_reference_query(medium_data, "validate_requests"):
        if request["status"] == "valid":
            requests_by_state[request["customer_state"]].append(request)
    rows = what_if_promised_days(spark, medium_data, model, order=changes).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(requests_by_state, range(1, 61))
    )
    for state, days, n_requests, mean_score, n_late, n_low, n_medium, n_high in rows:
        scores = exact.probabilities(
            [
                request | changes | {"estimated_delivery_days": days}
                for request in requests_by_state[state]
            ]
        )
        assert n_requests == len(scores) == n_low + n_medium + n_high
        assert mean_score == pytest.approx(scores.mean(), abs=0.002)
        for actual_count, threshold in (
            (n_medium + n_high, 0.4),
            (n_late, 0.5),
            (n_high, 0.7),
        ):
            assert (
                sum(scores >= threshold + 0.002)
                <= actual_count
                <= sum(scores >= threshold - 0.002)
            )


def test_what_if_scores_single_order_without_request_data(
    spark, tmp_path, model, exact
):
    order = {
        name: str(value) for name, value in VALID_REQUEST.items() if name != "n_items"
    }
    (row,) = what_if_promised_days(
        spark, str(tmp_path), model, [20], order, one_order=True
    ).collect()
    (expected_score,) = exact.probabilities(
        [VALID_REQUEST | {"n_items": 1, "estimated_delivery_days": 20}]
    )
    assert row[:4] == ("RJ", 20, 1, pytest.approx(expected_score, abs=0.002))
    for invalid_order in ({}, order | {"colour": "red"}, order | {"n_items": "many"}):
        with pytest.raises(SettingError):
            what_if_promised_days(
                spark, str(tmp_path), model, order=invalid_order, one_order=True
            )
