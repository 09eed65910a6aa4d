"""Tests that streams produce the expected result regardless of arrival order or interruptions."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from latewatch.operators.joins import seek
from latewatch.operators.sizing import TASK_SIZE_SETTING
from latewatch.sources.warehouse import Warehouse
from latewatch.streaming.ingest import stream_ingest_files
from latewatch.streaming.monitoring import stream_category_drift, stream_model_metrics
from latewatch.streaming.orders import stream_late_rate_by_state, stream_order_state
from latewatch.streaming.repeats import deduplicate_within_arrow_batches
from latewatch.streaming.requests import stream_request_errors
from latewatch.streaming.runner import Pace
from tests import marketplace
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    run_query,
    count_scanned_rows,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def test_arrow_deduplication_reduces_hot_key_and_preserves_all_keys(spark):
    skewed_df = spark.range(0, 30_000, 1, 3).selectExpr("if(id % 3 = 0, -1, id) AS key")
    counts = (
        deduplicate_within_arrow_batches(skewed_df, "key")
        .selectExpr("count(DISTINCT key)", "count_if(key = -1)")
        .first()
    )
    assert tuple(counts) == (20_001, 3)


def test_arrow_deduplication_sends_only_key_column_to_python(spark):
    deduplicated_df = deduplicate_within_arrow_batches(
        spark.range(0, 4, 1, 1).selectExpr("id DIV 2 AS key", "string(id) AS body"),
        "key",
    )
    assert_same_rows(deduplicated_df.collect(), [(0, "0"), (1, "2")])
    plan_lines = (
        deduplicated_df._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    (arrow_node,) = (line for line in plan_lines if "Arrow" in line)
    assert "body" not in arrow_node


def test_updates_with_null_order_id_are_rejected_exactly_once(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        stream_order_state(spark, awkward_data, str(tmp_path))
    expected = run_query(
        awkward_data,
        "SELECT DISTINCT update_id FROM order_updates WHERE order_id IS NULL",
    )
    rejected_df = (
        Warehouse(spark, tmp_path).read("live_rejected_updates").select("update_id")
    )
    assert expected
    assert_same_rows(rejected_df.collect(), [row.values() for row in expected])


def test_csv_files_are_ingested_once_regardless_of_modification_time(spark, tmp_path):
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
    target = str(tmp_path / "raw")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "sellers_[1].csv").write_text(
        header + 's1,1,"two\nlines",SP\ntoo,short\n'
    )
    stream_ingest_files(spark, str(landing_dir), target)
    (landing_dir / "sellers_2.csv").write_text(header + "s2,2,vila,RJ\n")
    a_month_ago = time.time() - 30 * 86_400
    os.utime(landing_dir / "sellers_2.csv", (a_month_ago, a_month_ago))
    ingest_log_df = stream_ingest_files(spark, str(landing_dir), target)
    assert_same_rows(
        ingest_log_df.collect(),
        [
            ("sellers", "sellers_[1].csv", 1, 1, 1),
            ("sellers", "sellers_2.csv", 1, 0, 1),
        ],
    )
    assert Warehouse(spark, target).read("raw_sellers").count() == 2


def test_ingesting_into_source_preserves_existing_rows(spark, tmp_path):
    incoming_rows = marketplace.csv_lines("sellers", "sellers.csv", ["new,1,vila,SP"])
    source = marketplace.write(
        tmp_path, marketplace.generate_clean_tables(5) | {"csv_lines": incoming_rows}
    )
    stream_ingest_files(spark, source, source)
    assert [
        Warehouse(spark, source).read(name).count()
        for name in ("raw_sellers", "raw_orders")
    ] == [6, 5]


def test_customer_state_lookup_is_rewritten_only_when_customers_change(spark, tmp_path):
    source = marketplace.write(
        tmp_path, {"raw_customers": [{"customer_id": "c0", "customer_state": "sp"}]}
    )
    lookup_table = Warehouse(spark, source).table("_progress/customer_states")
    for update_id, (customer_id, expected_version) in enumerate(
        [("c0", 1), ("c0", 1), ("c1", 2)]
    ):
        if customer_id == "c1":
            marketplace.append_parquet_file(
                tmp_path,
                "raw_customers",
                [{"customer_id": "c1", "customer_state": "RJ"}],
            )
        order_update = marketplace.update(
            update_id, 1, 1, marketplace.order(f"o{update_id}", customer_id)
        )
        marketplace.append_parquet_file(tmp_path, "order_updates", [order_update])
        rates_df = stream_late_rate_by_state(spark, source, source)
        assert lookup_table.latest().number == expected_version
    assert sorted(rates_df.collect()) == [("RJ", 1, 0, 0.0), ("SP", 2, 0, 0.0)]


def test_small_batch_prunes_customer_and_history_scans(spark, tmp_path, monkeypatch):
    table_size = 200_000
    session = spark.newSession()
    scanned_counts = []
    session.conf.set(TASK_SIZE_SETTING, "256k")
    tables = {
        "raw_customers": [
            {"customer_id": f"c{n}", "customer_state": "SP"} for n in range(table_size)
        ],
        "order_updates": [
            marketplace.update(n, 1, 1, marketplace.order(f"o{n}", f"c{n}"))
            for n in range(table_size)
        ],
    }
    source = marketplace.write(tmp_path, tables)
    stream_late_rate_by_state(session, source, source)

    def spy_on_seek(*args):
        matched_df = seek(*args)
        scanned_counts.append(matched_df.collect() and count_scanned_rows(matched_df))
        return matched_df

    for module in ("latewatch.streaming.orders", "latewatch.sources.keyed"):
        monkeypatch.setattr(f"{module}.seek", spy_on_seek)
    cancellation = marketplace.update(
        table_size, 2, 2, marketplace.order("o77777", "c77777", order_status="canceled")
    )
    marketplace.append_parquet_file(tmp_path, "order_updates", [cancellation])
    assert stream_late_rate_by_state(session, source, source).collect() == [
        ("SP", table_size - 1, 0, 0.0)
    ]
    # Each lookup scans one Parquet page (a tenth of its table) plus the single row in the micro-batch.
    assert len(scanned_counts) == 2 and all(
        0 < n_rows <= table_size / 10 + 1 for n_rows in scanned_counts
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    source = marketplace.write(tmp_path / "source", {})
    target = str(tmp_path / "target")
    session = spark.newSession()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_request_errors, session, source, target, Pace(interval="0 seconds")
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        for query in session.streams.active:
            try:
                query.processAllAvailable()
                marketplace.append_parquet_file(
                    tmp_path / "source",
                    "score_requests",
                    marketplace.generate_edge_case_tables()["score_requests"],
                )
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
        assert_matches_reference(future.result(), source, "stream_request_errors")
