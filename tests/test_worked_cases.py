"""Test reports on small datasets whose expected results were calculated by hand, independently of the SQL definitions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from latewatch.monitoring import drift, performance
from latewatch.plans import quality
from latewatch.reports import cohorts, exploration
from tests import marketplace
from tests.comparing import assert_same_rows
from tests.marketplace import BOUGHT, VALID_REQUEST, order, build_request_body, make_row


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Five orders that produce seven mart rows: a has two payments, b has two reviews, and e has no items or payments.

    order  account  person  purchased  days late  value  freight  category  reviews
    a      c1       ann     January    0          10     2        toys      5
    b      c2       ann     March      0          20     4        toys      4, 1
    c      c3       bob     January    0          30     6        art       5
    d      c3       bob     March      10         5000   200      art       2
    e      unknown          March      0                                    5
    """
    january_purchase = {"order_purchase_timestamp": datetime(2024, 1, 15)}
    order_items = {
        "a": ("toy", 8, 2),
        "b": ("toy", 16, 4),
        "c": ("art", 24, 6),
        "d": ("art", 4800, 200),
    }
    customers = [("c1", "ann", "SP"), ("c2", "ann", "SP"), ("c3", "bob", " rj")]
    payments = [
        ("a", "voucher"),
        ("a", "Boleto "),
        ("b", "boleto"),
        ("c", "boleto"),
        ("d", "credit_card"),
    ]
    tables = {
        "raw_customers": [
            make_row("raw_customers", customer_id, person_id, "1", "vila", state)
            for customer_id, person_id, state in customers
        ],
        "raw_sellers": [make_row("raw_sellers", "s", None, "1", "porto", "SP")],
        "raw_products": [
            make_row("raw_products", "toy", " Toys"),
            make_row("raw_products", "art", "art"),
        ],
        "raw_orders": [
            order("a", "c1", **january_purchase),
            order("b", "c2"),
            order("c", "c3", **january_purchase),
            order("d", "c3", timedelta(days=10)),
            order("e", "unknown"),
        ],
        "raw_order_items": [
            make_row(
                "raw_order_items",
                order_id,
                1,
                product_id,
                "s",
                Decimal(price),
                Decimal(freight),
            )
            for order_id, (product_id, price, freight) in order_items.items()
        ],
        "raw_order_payments": [
            make_row("raw_order_payments", *payment, 1, Decimal(1))
            for payment in payments
        ],
        "raw_order_reviews": [
            make_row("raw_order_reviews", order_id, "r", int(score))
            for order_id, score in zip("abbcde", "541525")
        ],
        "score_requests": [
            make_row("score_requests", request_id, BOUGHT, BOUGHT, body)
            for request_id, body in [
                *[(1, build_request_body(n_items=1, purchase_month=2))] * 2,
                (2, "{}"),
            ]
        ],
    }
    return marketplace.write(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def scores(tmp_path_factory) -> str:
    """Delayed rows scored 0.7 and 0.57, on-time rows scored 0.69 and 0.4, and two invalid rows (score > 1, null label)."""
    labeled_scores = [(1, 0.7), (1, 0.57), (0, 0.69), (0, 0.4), (1, 1.5), (None, 0.1)]
    tables = {
        "feature_exports": [
            make_row("feature_exports", i, "current", is_delayed=pair[0])
            for i, pair in enumerate(labeled_scores)
        ],
        "model_scores": [
            make_row("model_scores", i, i, "m", BOUGHT, pair[1])
            for i, pair in enumerate(labeled_scores)
        ]
        * 2,
    }
    return marketplace.write(tmp_path_factory.mktemp("scores"), tables)


def test_person_ltv_cohort(spark, shop):
    expected = [(date(2024, 1, 1), 0, 2, 50, 50), (date(2024, 1, 1), 2, 2, 5040, 5090)]
    assert cohorts.person_ltv_cohort(spark, shop).collect() == expected


def test_fanout_audit(spark, shop):
    expected = [("a", 2, 1, 1, 1, 2, 10), ("b", 2, 1, 1, 2, 1, 20)]
    assert sorted(quality.quality_fanout_audit(spark, shop).collect()) == expected


def test_snapshot_mart_reconciliation(spark, shop):
    assert sorted(quality.snapshot_mart_reconciliation(spark, shop).collect()) == [
        ("a", "SP", "no_prazo", 5, 1, 2, "count"),
        ("c", " rj", "no_prazo", 5, 1, 0, "only_snapshot"),
        ("c", "RJ", "no_prazo", 5, 0, 1, "only_mart"),
        ("d", " rj", "atraso_grave", 2, 1, 0, "only_snapshot"),
        ("d", "RJ", "atraso_grave", 2, 0, 1, "only_mart"),
    ]


def test_review_boxplot(spark, shop):
    # On-time review scores are 1 4 5 5 5 5, so the lower fence is 4.25 - 1.5 * 0.75.
    expected = [
        ("no_prazo", 6, 4.25, 5.0, 5.0, 4.0, 5.0, 1),
        ("atraso_grave", 1, 2.0, 2.0, 2.0, 2.0, 2.0, 0),
    ]
    assert_same_rows(exploration.eda_review_boxplot(spark, shop).collect(), expected)


def test_value_outliers(spark, shop):
    # Order values are 10 10 20 20 30 5000 and freight values are 2 2 4 4 6 200. The 99th percentile is at index 4.95.
    expected = [
        ("order_total_value", 6, 12.5, 20.0, 27.5, 10.0, 30.0, 1, 30 + 0.95 * 4970),
        ("avg_freight_value", 6, 2.5, 4.0, 5.5, 2.0, 6.0, 1, 6 + 0.95 * 194),
    ]
    assert_same_rows(exploration.eda_value_outliers(spark, shop).collect(), expected)


def test_value_outliers_caps_boxplot_stats_but_not_p99(spark, tmp_path):
    tables = marketplace.generate_clean_tables(1)
    tables["raw_order_items"][0] |= {
        "price": Decimal(4800),
        "freight_value": Decimal(200),
    }
    boxplot_stats = sorted(
        exploration.eda_value_outliers(
            spark, marketplace.write(tmp_path, tables)
        ).collect()
    )
    assert [(row.median, row.p99) for row in boxplot_stats] == [
        (150, 200),
        (1000, 5000),
    ]


def test_column_profile(spark, shop):
    profiles = sorted(exploration.eda_column_profile(spark, shop).collect())
    positions_with_nulls = [3, 4, *range(16, 24)]
    assert [profile.position for profile in profiles] == list(range(1, 24))
    assert (profiles[2].column_name, profiles[15].column_name) == (
        "customer_state",
        "n_items",
    )
    for profile in profiles:
        is_complete = profile.position not in positions_with_nulls
        assert profile[3:] == (
            (7, 7, 0, 0, None)
            if is_complete
            else (7, 6, 1, 14.29, positions_with_nulls.index(profile[0]) + 1)
        )


def test_category_counts(spark, shop):
    assert sorted(exploration.eda_category_counts(spark, shop).collect()) == [
        ("payment_type", 1, "boleto", 4),
        ("payment_type", 2, "credit_card", 1),
        ("payment_type", 3, "voucher", 1),
        ("primary_product_category", 1, "toys", 4),
        ("primary_product_category", 2, "art", 2),
    ]


def test_threshold_sweep(spark, scores):
    sweep = sorted(performance.model_threshold_sweep(spark, scores).collect())
    assert [row[2:4] for row in sweep] == [(2, 2)] * 41 + [(2, 1)] * 17 + [
        (1, 1)
    ] * 12 + [(1, 0)] + [(0, 0)] * 30
    assert sweep[57][4:] == pytest.approx((2 / 3, 1, 0.5, 0.8)) and sweep[100][4:] == (
        0,
        0,
        0,
        0,
    )


def test_risk_level_outcomes(spark, scores):
    expected = [
        ("m", "baixo", 0, 0, None, None, 0.0),
        ("m", "medio", 3, 1, 1 / 3, 1.66 / 3, 0.5),
        ("m", "alto", 1, 1, 1.0, 0.7, 0.5),
    ]
    assert_same_rows(performance.risk_level_outcomes(spark, scores).collect(), expected)


def test_kolmogorov_smirnov_by_state(spark, tmp_path):
    samples = {
        ("SP", "reference"): range(30),
        ("SP", "current"): range(11, 41),
        ("MG", "reference"): range(30),
        ("MG", "current"): range(10, 40),
        ("RJ", "reference"): range(30),
        ("RJ", "current"): range(29),
    }
    exports = [
        VALID_REQUEST | {"customer_state": state, "dataset": dataset, "n_items": value}
        for (state, dataset), values in samples.items()
        for value in values
    ]
    ks_results = drift.drift_ks_by_state(
        spark, marketplace.write(tmp_path, {"feature_exports": exports})
    ).collect()
    critical_value = 1.358 * math.sqrt(2 / 30)
    expected = [
        ("SP", "n_items", 30, 30, 11 / 30, critical_value, True),
        ("MG", "n_items", 30, 30, 10 / 30, critical_value, False),
    ]
    assert len(ks_results) == 14
    assert_same_rows([row for row in ks_results if row.ks_statistic], expected)


def test_drift_requests_vs_training(spark, shop):
    # Compare one request with six complete mart rows. The mart months are 1 1 1 3 3 3, and two rows are from RJ.
    drift_by_column = {
        row.column_name: row
        for row in drift.drift_requests_vs_training(spark, shop).collect()
    }
    assert len(drift_by_column) == 11 and {
        (*row[1:3], row.dataset_drift) for row in drift_by_column.values()
    } == {(6, 1, True)}
    expected = {
        "purchase_month": 1,
        "n_items": 0,
        "payment_installments": 3 / 0.001,
        "primary_seller_state": 0,
        "primary_product_category": math.sqrt(math.log(2)),
        "customer_state": math.sqrt((math.log(2) / 3 + math.log(1.5)) / 2),
    }
    for name, score in expected.items():
        assert (drift_by_column[name].score, drift_by_column[name].drifted) == (
            pytest.approx(score),
            score > 0,
        )
