"""Tests for the data quality checks and the weekly refresh they gate."""

from __future__ import annotations

import pytest

from latewatch.errors import ChecksFailed, RefreshFailed
from latewatch.ml.models import LogisticBaseline
from latewatch.operators.checks import (
    accepted_values,
    check_results,
    find_failing_values,
    not_null,
    relationships,
    unique,
)
from latewatch.operators.frames import create_literal_df
from latewatch.plans.quality import CHECKS, quality_gate
from latewatch.plans.refresh import Stage, run_stages, weekly_refresh
from latewatch.sources.warehouse import Warehouse
from tests import marketplace
from tests.comparing import assert_same_rows


def test_counts_violations_for_each_check_type(spark):
    models = {
        "child": create_literal_df(
            spark, [(value,) for value in (1, 1, 1, 2, 3, 3, None, None)], "owner int"
        ),
        "parent": create_literal_df(spark, [(1,), (2,), (9,), (None,)], "id bigint"),
    }
    checks = [
        not_null("child", "owner"),
        unique("child", "owner"),
        accepted_values("child", "owner", [2, 3]),
        relationships("child", "owner", "parent", "id"),
        unique("parent", "id"),
    ]
    assert_same_rows(
        check_results(checks, models.get)
        .select("model", "check_name", "violations", "passed")
        .collect(),
        [
            ("child", "not_null", 2, False),
            ("child", "unique", 2, False),
            ("child", "accepted_values", 1, False),
            ("child", "relationships", 2, False),
            ("parent", "unique", 0, True),
        ],
    )
    assert_same_rows(
        find_failing_values(checks, models.get)
        .select("check_name", "value", "n_rows")
        .collect(),
        [
            ("not_null", None, 2),
            ("unique", "1", 3),
            ("unique", "3", 2),
            ("accepted_values", "1", 3),
            ("relationships", "3", 2),
        ],
    )


def test_clean_tables_pass_quality_gate_until_stricter_check_is_added(spark, tmp_path):
    source = marketplace.write(tmp_path, marketplace.generate_clean_tables(20))
    assert quality_gate(spark, source).count() == 32
    with pytest.raises(ChecksFailed) as exc_info:
        quality_gate(
            spark, source, [*CHECKS, unique("stg_order_payments", "payment_type")]
        )
    assert exc_info.value.failed == ["unique(stg_order_payments.payment_type)"]


def test_weekly_refresh_replaces_model_only_when_checks_pass(spark, tmp_path):
    tables = marketplace.generate_clean_tables()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    options = {
        "target": warehouse.location,
        "strict": True,
        "candidates": [LogisticBaseline()],
    }
    report = weekly_refresh(
        spark, marketplace.write_csv_delivery(tmp_path / "clean", tables), **options
    )
    stages = [(stage.status, stage.n) for stage in report.collect()]
    assert stages == [("ok", 1012), ("ok", 200), ("ok", 0), ("ok", 200)]
    model_dirs = warehouse.table("delay_model").folders()

    tables["raw_order_payments"].append(tables["raw_order_payments"][0])
    with pytest.raises(
        RefreshFailed, match=r"unique\(fct_delivery_performance.order_id\)"
    ) as exc_info:
        weekly_refresh(
            spark, marketplace.write_csv_delivery(tmp_path / "dirty", tables), **options
        )
    stages = [(stage.status, stage.n) for stage in exc_info.value.report.collect()]
    assert stages == [("ok", 1013), ("ok", 201), ("failed", 1), ("skipped", None)]
    assert warehouse.read("fct_delivery_performance").count() == 201
    assert warehouse.read("check_results").filter("NOT passed").count() == 1
    assert warehouse.table("delay_model").folders() == model_dirs


@pytest.mark.parametrize(
    ("errors", "statuses"), [(2, ["ok", "ok"]), (3, ["failed", "skipped"])]
)
def test_stage_respects_retry_limit(spark, errors, statuses):
    attempts = []

    def run_flaky_stage() -> int:
        attempts.append(1)
        if len(attempts) <= errors:
            raise OSError("made-up outage")
        return 1

    report = run_stages(
        spark,
        [
            Stage("first", run_flaky_stage, retries=2),
            Stage("second", lambda: 1, retries=0),
        ],
        strict=False,
    )
    assert [stage.status for stage in report.collect()] == statuses
    assert len(attempts) == 3
