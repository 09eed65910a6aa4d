"""Tests that applying the change log produces the same tables regardless of batching, failures or incremental runs."""

from __future__ import annotations

from datetime import timedelta

import pytest

from latewatch.plans.changes import (
    merge_updates,
    refresh_delivery_incremental,
    upsert_orders,
)
from latewatch.plans.marts import fct_delivery_performance
from latewatch.reports.kpis import delay_impact_on_review, headline_kpis
from latewatch.sources.warehouse import Warehouse
from tests import marketplace
from tests.comparing import assert_matches_reference, assert_same_rows
from tests.marketplace import order, make_row, update
from tests.stopping import stopped_before_commit


@pytest.fixture
def one_correction(tmp_path) -> str:
    """Write three on-time orders and an update that makes one of them eight days late."""
    order_ids = ("untouched", "corrected", "canceled", "new")
    tables = {
        "raw_orders": [order(order_id) for order_id in order_ids[:3]],
        "raw_order_reviews": [
            make_row("raw_order_reviews", order_id) for order_id in order_ids
        ],
        "order_updates": [
            update(1, 5, 5, order("corrected", late_by=timedelta(days=8)))
        ],
    }
    return marketplace.write(tmp_path, tables)


@pytest.mark.parametrize("batches", [1, 7])
def test_upsert_is_idempotent_and_independent_of_batch_count(
    spark, awkward_data, tmp_path, batches
):
    assert_matches_reference(
        upsert_orders(spark, awkward_data, str(tmp_path), batches),
        awkward_data,
        "upsert_orders",
    )
    orders_table = Warehouse(spark, tmp_path).keyed_table("current_orders")
    rows_before_replay = orders_table.read().collect()
    merge_updates(
        orders_table,
        Warehouse(spark, awkward_data).read("order_updates").filter("update_id < 70"),
    )
    assert_same_rows(orders_table.read().collect(), rows_before_replay)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upsert_orders, "current_orders"),
        (refresh_delivery_incremental, "fct_delivery_performance"),
    ],
    ids=["orders", "mart"],
)
def test_interrupted_run_leaves_table_readable_and_resumes(
    spark, awkward_data, tmp_path, job, table
):
    with stopped_before_commit(table, after=2):
        job(spark, awkward_data, str(tmp_path))
    assert not Warehouse(spark, tmp_path).read(table).isEmpty()
    assert_matches_reference(
        job(spark, awkward_data, str(tmp_path)), awkward_data, job.__name__
    )


def test_incremental_run_rewrites_only_changed_orders(spark, one_correction, tmp_path):
    refresh_delivery_incremental(spark, one_correction, one_correction)
    stale_update = update(2, 4, 6, order("corrected", late_by=timedelta(days=1)))
    new_updates = [
        stale_update,
        update(3, 6, 6, order("canceled", order_status="canceled")),
        update(4, 6, 6, order("new")),
    ]
    marketplace.append_parquet_file(tmp_path, "order_updates", new_updates)
    mart_df = refresh_delivery_incremental(
        spark, one_correction, one_correction, batches=1
    )
    expected = [("untouched", 0.0), ("corrected", 8.0), ("new", 0.0)]
    assert_same_rows(mart_df.select("order_id", "delay_days").collect(), expected)
    refresh_delivery_incremental(spark, one_correction, one_correction)
    latest_patch_df = spark.read.parquet(
        Warehouse(spark, tmp_path).table("fct_delivery_performance").latest().path
    )
    assert {row.order_id for row in latest_patch_df.collect()} == {"canceled", "new"}


def test_updates_appear_in_reports_and_are_reapplied_after_mart_rebuild(
    spark, one_correction
):
    for _ in range(2):
        fct_delivery_performance(spark, one_correction, one_correction)
        assert headline_kpis(spark, one_correction).first().late_rate == 0
        refresh_delivery_incremental(spark, one_correction, one_correction)
        assert headline_kpis(spark, one_correction).first().late_rate == pytest.approx(
            1 / 3
        )


@pytest.mark.parametrize("job", [upsert_orders, refresh_delivery_incremental])
def test_incremental_runs_handle_late_arriving_files_and_reloaded_orders(
    spark, tmp_path, job
):
    tables = marketplace.generate_edge_case_tables()
    change_log = sorted(tables["order_updates"], key=lambda row: row["received_at"])
    source = marketplace.write(
        tmp_path,
        tables
        | {"order_updates": change_log[80:], "raw_orders": tables["raw_orders"][::2]},
    )
    job(spark, source, source, batches=1)
    marketplace.append_parquet_file(tmp_path, "order_updates", change_log[:80])
    assert_matches_reference(
        job(spark, source, source, batches=2), source, job.__name__
    )
    marketplace.append_parquet_file(tmp_path, "raw_orders", tables["raw_orders"][1::2])
    assert_matches_reference(
        job(spark, source, source, batches=1), source, job.__name__
    )


def test_report_does_not_shuffle_patched_mart(spark, strained, one_correction):
    refresh_delivery_incremental(spark, one_correction, one_correction)
    report_df = delay_impact_on_review(strained, one_correction)
    assert (
        "hashpartitioning(order_id"
        not in report_df._jdf.queryExecution().executedPlan().toString()
    )
    assert report_df.count() == 2
