"""Tests for table storage: atomic writes, idempotent replays and lossless round trips."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from latewatch.errors import CheckpointMismatchError, MissingTableError, SettingError
from latewatch.operators.frames import create_literal_df
from latewatch.sources import keyed
from latewatch.sources.keyed import KeyedTable
from latewatch.sources.scratch import materialize, create_scratch_folder, scratch_scope
from latewatch.sources.tables import CsvTable, Table
from latewatch.sources.upkeep import compact_table, list_published
from latewatch.sources.warehouse import Warehouse, read_dataset
from tests.comparing import assert_same_rows
from tests.stopping import stopped_before_commit


def test_interrupted_replace_preserves_previous_version(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("numbers")
    table.replace(spark.range(3))
    with stopped_before_commit("numbers"):
        table.replace(spark.range(5))
    assert table.read().count() == 3
    assert table.replace(spark.range(4)).count() == 4
    status_by_folder = {
        Path(row.folder).name: row.status
        for row in list_published(spark, str(tmp_path)).collect()
    }
    assert status_by_folder == {
        "000001-full": "superseded",
        "000002-full": "superseded",
        "000003-full": "current",
    }


def test_append_skips_replayed_batch_and_rejects_stale_checkpoint(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)
    assert table.read().count() == 4
    with pytest.raises(CheckpointMismatchError):
        table.append(spark.range(2), 0)


def test_compaction_preserves_last_batch_metadata(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("numbers")
    for batch_id in (0, 1):
        table.append(spark.range(2), batch_id, note=f"after {batch_id}")
    assert compact_table(spark, str(tmp_path), "numbers").count() == 4
    table.append(spark.range(2), 1)
    assert (len(table.folders()), table.read().count(), table.note()) == (
        1,
        4,
        "after 1",
    )


def test_published_table_takes_precedence_over_source_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(MissingTableError):
        warehouse.read("numbers")
    spark.range(2).write.parquet(f"{tmp_path}/numbers.parquet")
    assert warehouse.read("numbers").count() == 2
    warehouse.table("numbers").replace(spark.range(3))
    assert (warehouse.names(), warehouse.read("numbers").count()) == (["numbers"], 3)


@pytest.mark.parametrize("max_patches", [2, 10], ids=["compacted", "layered"])
def test_patches_upsert_and_delete_all_rows_for_a_key(spark, tmp_path, max_patches):
    def create_df(*rows):
        return create_literal_df(spark, rows, "n int, key string")

    table = KeyedTable(spark, str(tmp_path), "key", max_patches)
    table.stored.replace(
        create_df((1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c"), (5, "c"))
    )
    table.patch(create_df((6, "a"), (7, "d")))
    table.patch(create_df((8, "d"), (9, "d")), cleared=create_df((0, "b"), (0, "d")))
    table.patch(create_df((10, "a")))
    assert_same_rows(
        table.read().collect(),
        [(10, "a"), (4, None), (5, "c"), (5, "c"), (8, "d"), (9, "d")],
    )
    assert_same_rows(
        table.read(keys_of=create_df((0, "a"), (0, "a"), (0, "b"))).collect(),
        [(10, "a")],
    )
    assert_same_rows(spark.sql(table.as_sql()).collect(), table.read().collect())


def test_patches_exceeding_broadcast_limit_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PATCH_BYTES", 20_000)
    table = KeyedTable(spark, str(tmp_path), "id")
    table.stored.replace(spark.range(10))
    table.patch(spark.range(5, 15, 1, 1))
    assert len(table.stored.folders()) == 2
    table.patch(spark.range(12, 20_000))
    assert (len(table.stored.folders()), table.read().count()) == (1, 20_000)


def test_small_files_with_many_keys_are_not_coalesced_to_one_partition(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", in_key_order=True)
    for patch_index, start in enumerate((0, 500_000)):
        table.patch(
            spark.range(start, start + 600_000).selectExpr("id", f"{patch_index} AS n")
        )
        df = table.read()
        assert "Coalesce 1" not in df._jdf.queryExecution().executedPlan().toString()
        assert "BROADCAST" not in table.as_sql()
        assert tuple(df.selectExpr("count(*)", "sum(n)").first()) == (
            start + 600_000,
            patch_index * 600_000,
        )


def test_appends_extend_source_table_before_and_after_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    spark.range(5).write.parquet(f"{tmp_path}/numbers.parquet")
    warehouse.table("numbers").append(spark.range(2))
    assert (
        warehouse.read("numbers").count()
        == compact_table(spark, str(tmp_path), "numbers").count()
        == 7
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded\t",
        '"',
        '""',
        'a,"b"',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    texts += ["#x", "null", "🙂", "x" * 100_000]
    rows = [(text, "-1.50" if text else None, text) for text in texts]
    df = create_literal_df(
        spark, rows, "first string, amount decimal(18,2), last string"
    )
    stored_df = CsvTable(spark, str(tmp_path), df.schema).replace(df)
    assert_same_rows(
        stored_df.collect(),
        [(first, amount and Decimal(amount), last) for first, amount, last in rows],
    )
    assert list(tmp_path.glob("*/*.csv.gz"))
    assert read_dataset(spark, str(tmp_path)).columns == df.columns


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark))
        assert materialize(spark.range(3)).count() == 3
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)
