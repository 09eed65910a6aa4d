"""Tests for persistent catalog views over the marts and for the clean output of the quarantine job."""

from __future__ import annotations

import pytest

from latewatch.errors import MissingTableError, SettingError
from latewatch.ml.models import LogisticBaseline
from latewatch.plans.changes import refresh_delivery_incremental
from latewatch.plans.marts import build_marts
from latewatch.plans.models import LAYERS
from latewatch.plans.quarantine import quarantine_failing_rows
from latewatch.plans.refresh import weekly_refresh
from latewatch.plans.serving import publish_mart_catalog
from latewatch.reports.bi import bi_star_export
from latewatch.sources.catalog import attach_tables
from latewatch.sources.schemas import FEEDS
from latewatch.sources.upkeep import compact_table
from latewatch.sources.warehouse import Warehouse
from tests import marketplace
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_query,
)
from tests.stopping import stopped_before_commit


def test_same_views_report_counts_for_both_publishes(spark, awkward_data, tmp_path):
    expected = []
    for mart in LAYERS["marts"]:
        is_delivery_mart = mart == "fct_delivery_performance"
        for publish_no, query_name in (
            (1, mart),
            (2, "refresh_delivery_incremental" if is_delivery_mart else mart),
        ):
            rows = run_reference_query(awkward_data, query_name)
            keys = {next(iter(row.values())) for row in rows} - {None}
            n_late = (
                sum(row["is_delayed"] for row in rows) if is_delivery_mart else None
            )
            expected.append(
                (publish_no, mart, f"shop.{mart}", len(rows), len(keys), n_late)
            )
    assert_same_rows(
        publish_mart_catalog(spark, awkward_data, str(tmp_path), "shop").collect(),
        expected,
    )

    new_session = spark.newSession()
    new_session.sql("DROP VIEW shop.fct_delivery_performance")
    assert dict(attach_tables(new_session, str(tmp_path)).collect()) == {
        mart: f"shop.{mart}" for mart in LAYERS["marts"]
    }
    assert_matches_reference(
        new_session.table("shop.fct_delivery_performance"),
        awkward_data,
        "refresh_delivery_incremental",
    )


def test_view_tracks_exports_and_patches_and_survives_interrupted_write(
    spark, awkward_data, tmp_path
):
    small_source = marketplace.write(
        tmp_path / "few", marketplace.generate_clean_tables(5)
    )
    target = str(tmp_path / "BI-Folder")
    view_name = "bi_folder_marts.fct_delivery_performance"
    with pytest.raises(MissingTableError):
        attach_tables(spark, target)
    bi_star_export(spark, small_source, target)
    with stopped_before_commit("fct_delivery_performance"):
        build_marts(spark, awkward_data, target)
    assert spark.table(view_name).count() == 5
    bi_star_export(spark, awkward_data, target)
    assert_matches_reference(
        spark.table(view_name), awkward_data, "fct_delivery_performance"
    )
    refresh_delivery_incremental(spark, awkward_data, target, batches=2)
    assert_matches_reference(
        spark.table(view_name), awkward_data, "refresh_delivery_incremental"
    )
    compacted_df = compact_table(spark, target, "fct_delivery_performance")
    assert sorted(spark.table(view_name).inputFiles()) == sorted(
        compacted_df.inputFiles()
    )


def test_quarantine_preserves_all_rows_and_clean_output_feeds_training(
    spark, medium_data, tmp_path
):
    raw_warehouse = Warehouse(spark, medium_data)
    clean_warehouse = Warehouse(spark, tmp_path / "clean")
    landing_dir = f"{tmp_path}/delivery"
    counts = quarantine_failing_rows(
        spark, medium_data, clean_warehouse.location, landing_dir
    ).collect()
    for feed in FEEDS:
        combined_df = clean_warehouse.read(f"raw_{feed}").union(
            clean_warehouse.read(f"quarantine_{feed}").drop("outcome")
        )
        assert_same_rows(
            combined_df.collect(), raw_warehouse.read(f"raw_{feed}").collect()
        )
    valid_counts = [row for row in counts if row.outcome == "kept"]
    assert_same_rows(
        quarantine_failing_rows(spark, clean_warehouse.location).collect(), valid_counts
    )

    weekly_warehouse = Warehouse(spark, tmp_path / "weekly")
    stages_df = weekly_refresh(
        spark,
        landing_dir,
        weekly_warehouse.location,
        True,
        retry_wait=0,
        candidates=[LogisticBaseline()],
    )
    assert [stage.status for stage in stages_df.collect()] == ["ok"] * 4
    assert stages_df.first().n == sum(row.n_rows for row in valid_counts)
    exprs_by_table = {
        "raw_orders": "order_purchase_timestamp",
        "raw_products": "nanvl(product_weight_g, NULL)",
    }
    for table_name, expr in exprs_by_table.items():
        assert_same_rows(
            *(
                warehouse.read(table_name).selectExpr(expr).collect()
                for warehouse in (weekly_warehouse, clean_warehouse)
            )
        )


def test_quarantine_rejects_overwriting_its_source(spark, tmp_path):
    with pytest.raises(SettingError):
        quarantine_failing_rows(spark, str(tmp_path), f"file://{tmp_path}/")
