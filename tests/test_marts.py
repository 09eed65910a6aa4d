"""Tests for marts and their reports: hand-computed results, publishing, and query plans."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from latewatch.errors import SourceError
from latewatch.plans import marts, snapshots, staging
from latewatch.plans.models import LAYERS
from latewatch.reports import adhoc, bi, cohorts, dashboard, exploration, kpis, sellers
from latewatch.sources.warehouse import Warehouse
from tests import marketplace
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_query,
    run_query,
)
from tests.marketplace import order, make_row


def get_source_tables(df) -> set[str]:
    return {
        part
        for file in df.inputFiles()
        for part in Path(file).parts
        if part.startswith(("raw_", "fct_"))
    }


def build_order_item(order_id, seller_id, price, freight="0"):
    return make_row(
        "raw_order_items",
        order_id,
        1,
        "p",
        seller_id,
        price and Decimal(price),
        freight and Decimal(freight),
    )


@pytest.fixture(scope="module")
def published(spark, medium_data, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("marts"))
    marts.build_marts(spark, medium_data, target)
    return target


def test_orders_fan_out_per_payment_and_items_per_seller_row(spark, tmp_path):
    source = marketplace.write(
        tmp_path,
        {
            "raw_orders": [
                order("o", late_by=timedelta(hours=36)),
                order("unreviewed"),
            ],
            "raw_order_reviews": [make_row("raw_order_reviews", "o", "r", 2)],
            "raw_order_payments": [
                make_row("raw_order_payments", "o", method)
                for method in (" Boleto", "voucher")
            ],
            "raw_sellers": [
                make_row("raw_sellers", "twice", seller_state=state)
                for state in ("sp", "RJ")
            ],
            "raw_order_items": [
                build_order_item("o", "twice", "10", "1"),
                build_order_item("o", "unknown", None, "4"),
            ],
        },
    )
    mart_df = marts.fct_delivery_performance(spark, source).select(
        "payment_type",
        "delay_days",
        "n_items",
        "order_total_value",
        "avg_freight_value",
        "primary_seller_state",
    )
    assert_same_rows(
        mart_df.collect(),
        [
            (method, 1.5, 3, Decimal("22.00"), 2.0, "RJ")
            for method in ("boleto", "voucher")
        ],
    )


def test_top_sellers_keeps_ties_and_returns_null_share_for_zero_revenue(
    spark, tmp_path
):
    prices = {
        "a": "30",
        "b": "25",
        "c": "20",
        "d": "10",
        "e": "7",
        "f": "7",
        "g": "1",
        "broke": "0",
    }
    seller_rows = [
        make_row("raw_sellers", seller_id, seller_state="SP") for seller_id in "abcdefg"
    ]
    item_rows = [
        build_order_item("o", seller_id, price) for seller_id, price in prices.items()
    ]
    source = marketplace.write(
        tmp_path, {"raw_sellers": seller_rows, "raw_order_items": item_rows}
    )
    ranked_df = sellers.top_sellers_by_state(spark, source).select(
        "seller_id", "rank_in_state", "pct_of_state_revenue"
    )
    expected = [
        ("a", 1, 30.0),
        ("b", 2, 25.0),
        ("c", 3, 20.0),
        ("d", 4, 10.0),
        ("e", 5, 7.0),
        ("f", 5, 7.0),
    ]
    assert_same_rows(ranked_df.collect(), [*expected, ("broke", 1, None)])
    top_two = sellers.top_ten_sellers(spark, source, size=2).collect()
    assert [seller.seller_label for seller in top_two] == ["Vendedor a", "Vendedor b"]


def test_cohorts_use_calendar_months_across_year_boundary(spark, tmp_path):
    purchase_times = {
        "first": datetime(2023, 12, 31, 23, 59),
        "next": datetime(2024, 1, 1),
        "again": datetime(2024, 1, 31),
    }
    purchase_times["undated"] = None
    source = marketplace.write(
        tmp_path,
        {
            "raw_orders": [
                order(order_id, order_purchase_timestamp=ts)
                for order_id, ts in purchase_times.items()
            ],
            "raw_order_reviews": [
                make_row("raw_order_reviews", order_id) for order_id in purchase_times
            ],
            "raw_order_items": [
                build_order_item(order_id, "s", "10") for order_id in purchase_times
            ],
        },
    )
    expected = [(0, 1, 10, 10), (1, 1, 20, 30), (None, 1, 10, 40)]
    assert list(map(tuple, cohorts.customer_ltv_cohort(spark, source).collect())) == [
        (date(2023, 12, 1), *month) for month in expected
    ]


def test_staging_logs_cast_failures_and_allows_missing_seller_name(
    spark, tmp_path, caplog
):
    raw_sellers_df = spark.sql(
        "SELECT 's' AS seller_id, explode(array('01', 'x', NULL)) AS seller_zip_code_prefix, "
        "'' AS seller_city, '' AS seller_state"
    )
    raw_sellers_df.write.parquet(f"{tmp_path}/raw_sellers.parquet")
    staged_df = staging.stg_sellers(spark, str(tmp_path))
    assert "seller_zip_code_prefix: 1 of 2 values could not be converted" in caplog.text
    assert_same_rows(
        staged_df.collect(), staging.stage_feed("sellers", raw_sellers_df).collect()
    )
    assert [seller.seller_name for seller in staged_df.collect()] == [None] * 3


def test_reports_all_source_errors_before_writing(spark, tmp_path):
    spark.sql("SELECT 1 AS order_id").write.parquet(f"{tmp_path}/raw_orders.parquet")
    with pytest.raises(SourceError) as exc_info:
        marts.build_marts(spark, str(tmp_path), f"{tmp_path}/marts")
    for message in (
        "raw_sellers does not exist",
        "raw_orders lacks customer_id",
        "raw_orders.order_id is not string",
    ):
        assert message in str(exc_info.value)
    assert not (tmp_path / "marts").exists()


def test_marts_are_tables_and_upstream_layers_are_views(spark, medium_data, published):
    assert Warehouse(spark, published).names() == sorted(LAYERS["marts"])
    for name in LAYERS["marts"]:
        assert_matches_reference(
            Warehouse(spark, published).read(name), medium_data, name
        )
    assert all(
        spark.catalog.tableExists(name)
        for name in (*LAYERS["staging"], *LAYERS["intermediate"])
    )


def test_reports_read_published_mart_with_column_pruning(
    spark, medium_data, published, capsys
):
    report = kpis.late_rate_by_state(spark, published)
    assert get_source_tables(report) == {"fct_delivery_performance"}
    report.explain("formatted")
    assert (
        "ReadSchema: struct<customer_state:string,is_delayed:int>"
        in capsys.readouterr().out
    )
    assert_matches_reference(report, medium_data, "late_rate_by_state")


def test_reports_without_item_metrics_do_not_scan_order_items(spark, medium_data):
    expected = {
        f"raw_{feed}.parquet"
        for feed in ("orders", "order_reviews", "order_payments", "customers")
    }
    assert (
        get_source_tables(kpis.delay_impact_on_review(spark, medium_data)) == expected
    )


def test_sliced_measures_match_cube_cell(spark, medium_data, published):
    cube = run_reference_query(medium_data, "bi_slicer_cube")
    (cell,) = [
        row for row in cube if tuple(row.values())[:3] == (1, "SP", "atraso_leve")
    ]
    sliced_df = bi.bi_measures(spark, published, states=["SP"], buckets=["atraso_leve"])
    assert_same_rows(sliced_df.collect(), [[cell[name] for name in sliced_df.columns]])


def test_bi_export_publishes_star_schema(spark, medium_data, published, tmp_path):
    assert_matches_reference(
        bi.bi_star_export(spark, published, str(tmp_path)),
        medium_data,
        "bi_star_export",
    )
    expected = [
        "dim_customers",
        "dim_sellers",
        "fct_delivery_performance",
        "fct_seller_performance",
    ]
    assert Warehouse(spark, tmp_path).names() == expected


def test_adhoc_sql_resolves_model_names(spark, medium_data):
    query = "SELECT customer_state, count(*) FROM {} JOIN raw_orders USING (customer_id) GROUP BY customer_state"
    result_df = adhoc.run_sql(spark, medium_data, query.format("DIM_CUSTOMERS"))
    expected = run_query(medium_data, query.format("${dim_customers}"))
    assert_same_rows(result_df.collect(), [row.values() for row in expected])


def test_dashboard_prefers_snapshots_and_warns_on_high_late_rate(
    spark, tmp_path, caplog
):
    source = marketplace.write(tmp_path, marketplace.generate_clean_tables(40))
    snapshots.build_snapshots(spark, source, source)
    marketplace.append_parquet_file(
        tmp_path,
        "raw_order_reviews",
        [make_row("raw_order_reviews", "o1", "second", 3)],
    )

    def get_dashboard_row_count(**options) -> float:
        return (
            dashboard.dashboard_panels(spark, source, **options)
            .filter("label = 'n_rows'")
            .first()
            .value
        )

    with caplog.at_level(logging.WARNING):
        assert (get_dashboard_row_count(), get_dashboard_row_count(use_marts=True)) == (
            40,
            41,
        )
    assert "of deliveries are late" in caplog.text


def test_eda_report_sections_match_standalone_reports(
    spark, medium_data, published, tmp_path
):
    metrics_df = exploration.eda_report(spark, published, str(tmp_path))
    (report_dir,) = Warehouse(spark, tmp_path).table("eda_report").folders()
    assert {path.name for path in Path(report_dir).iterdir() if path.is_dir()} == set(
        exploration.SECTIONS
    )
    for section in (
        "column_profile",
        "describe",
        "correlation",
        "value_outliers",
        "delay_histogram",
    ):
        assert_matches_reference(
            spark.read.parquet(f"{report_dir}/{section}"), medium_data, f"eda_{section}"
        )
    late_rate = (
        metrics_df.filter(
            "section = 'target_balance' AND item = '1' AND measure = 'share'"
        )
        .first()
        .value
    )
    assert late_rate == pytest.approx(
        run_reference_query(medium_data, "headline_kpis")[0]["late_rate"]
    )


def test_eda_report_supports_sampling(spark, large_data):
    metrics_df = exploration.eda_report(spark, large_data, sample=True)
    assert (
        metrics_df.filter("section = 'column_profile' AND measure = 'n_rows'")
        .first()
        .value
        == 10_000
    )


def test_stratified_sample_preserves_mart_distribution(spark, large_data, tmp_path):
    sample = [
        row.asDict()
        for row in exploration.eda_stratified_sample(
            spark, large_data, str(tmp_path)
        ).collect()
    ]
    mart = run_reference_query(large_data, "fct_delivery_performance")
    assert len(sample) == 10_000
    assert Counter(tuple(row.values()) for row in sample) <= Counter(
        tuple(row.values()) for row in mart
    )
    for column, tolerance in {
        "is_delayed": 1e-4,
        "customer_state": 0.025,
        "purchase_month": 0.025,
    }.items():
        sample_counts, mart_counts = (
            Counter(row[column] for row in rows) for rows in (sample, mart)
        )
        assert all(
            abs(sample_counts[value] / len(sample) - n / len(mart)) < tolerance
            for value, n in mart_counts.items()
        )
    assert (
        next(tmp_path.glob("delivery_sample/*/*.csv"))
        .read_text()
        .startswith("order_id,customer_id,")
    )


def test_sample_of_small_mart_returns_all_rows(spark, awkward_data):
    assert_matches_reference(
        exploration.eda_stratified_sample(spark, awkward_data),
        awkward_data,
        "fct_delivery_performance",
    )
