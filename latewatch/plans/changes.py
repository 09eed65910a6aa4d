"""Incremental updates to stored tables from the orders change log (CDC), avoiding full rebuilds.

An order's latest update is chosen by changed_at, with ties broken by the highest update_id. Results are therefore
independent of arrival order and batching, and applying a batch is idempotent.
Each batch is a single write, which also checkpoints the log files applied to the table. Later runs process all
remaining files, regardless of how old their updates are.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.operators.frames import union_all
from latewatch.operators.joins import restrict
from latewatch.operators.skew import NO_HOT_KEYS
from latewatch.plans.models import Models
from latewatch.plans.staging import stage_feed
from latewatch.session import run_concurrently
from latewatch.sources import catalog, files
from latewatch.sources.keyed import KeyedTable
from latewatch.sources.schemas import FEEDS, INPUT_TABLES
from latewatch.sources.scratch import materialize, scratch_scope
from latewatch.sources.warehouse import Warehouse

ORDER_COLUMNS = tuple(FEEDS["orders"].names)
DEFAULT_BATCHES = 3


class ChangeLogProgress(NamedTuple):
    """A table's checkpoint: fingerprints of the raw tables it was seeded from and of the log files applied to it."""

    seed: str
    consumed: frozenset[str] = frozenset()

    @classmethod
    def of(cls, table: KeyedTable) -> ChangeLogProgress | None:
        fingerprints = table.stored.note().split()
        return (
            cls(fingerprints[0], frozenset(fingerprints[1:])) if fingerprints else None
        )

    @property
    def note(self) -> str:
        return "\n".join((self.seed, *sorted(self.consumed)))


class UpdateBatch(NamedTuple):
    """A batch of updates and the checkpoint to record once it and all earlier batches have been applied."""

    updates: DataFrame
    progress: ChangeLogProgress


def latest_update_agg(*columns: str) -> Column:
    """Build an aggregate returning a struct of changed_at, update_id and ``columns`` from the group's latest update."""
    return F.expr(
        f"max(struct({', '.join(('changed_at', 'update_id', *columns))})) AS winner"
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, including its changed_at and update_id."""
    value_cols = [name for name in ORDER_COLUMNS if name != "order_id"]
    latest = (
        updates.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(latest_update_agg(*value_cols))
    )
    return latest.select("order_id", "winner.*").selectExpr(
        *ORDER_COLUMNS, "changed_at", "update_id"
    )


def pending_batches(
    log: DataFrame, progress: ChangeLogProgress, count: int
) -> list[UpdateBatch]:
    """Split the unconsumed ``log`` files into up to ``count`` batches covering equal intervals of arrival time.

    Only the last batch marks the files as consumed, so all of them are reprocessed after an interrupted run.
    """
    if count < 1:
        raise ValueError("there must be at least one batch")
    log_files = files.get_file_fingerprints(log)
    paths = [
        files.escape_glob(path)
        for fingerprint, path in log_files.items()
        if fingerprint not in progress.consumed
    ]
    if not paths:
        return []
    updates = log.sparkSession.read.schema(INPUT_TABLES["order_updates"]).parquet(
        *paths
    )
    first, last = updates.selectExpr("min(received_at)", "max(received_at)").first()
    batches = []
    for cutoff in sorted(
        {
            first + (last - first) * step // count
            for step in range(1, count)
            if first != last
        }
    ):
        is_received = F.expr(f"received_at <= TIMESTAMP_NTZ '{cutoff}'")
        batches.append(UpdateBatch(updates.filter(is_received), progress))
        updates = updates.filter(~is_received)
    return [
        *batches,
        UpdateBatch(updates, ChangeLogProgress(progress.seed, frozenset(log_files))),
    ]


def merge_updates(orders: KeyedTable, updates: DataFrame, note: str = "") -> None:
    """Upsert a batch into the stored orders. An update is written only if it is newer than the stored version."""
    # No need to filter out superseded rows: they are older than the rows that replace them.
    applied = orders.stored.read().filter("update_id IS NOT NULL")
    applied_versions = applied.selectExpr(
        "order_id AS seen_id", "struct(changed_at, update_id) AS seen"
    )
    is_stale = F.expr("order_id = seen_id AND seen >= struct(changed_at, update_id)")
    new_updates = get_latest_updates(updates).join(
        applied_versions, is_stale, "left_anti"
    )
    orders.patch(new_updates, note=note or orders.stored.note())


def upsert_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the change log into ``current_orders``, which is seeded from the raw orders.

    If the raw orders have been reloaded, the table is reseeded and the full log is replayed. Updates
    with a null order_id are written to ``rejected_updates``.
    """
    inputs = Warehouse(spark, source)
    outputs = Warehouse(spark, target)
    updates = inputs.read("order_updates")
    raw_orders = inputs.read("raw_orders")
    orders = outputs.keyed_table("current_orders")
    initial = ChangeLogProgress(files.fingerprint(raw_orders))
    rejected = updates.filter("order_id IS NULL").distinct()
    setup_jobs = {
        "rejected": partial(outputs.table("rejected_updates").replace, rejected)
    }
    progress = ChangeLogProgress.of(orders)
    if progress is None or progress.seed != initial.seed:
        seed_orders = raw_orders.selectExpr(
            "*",
            "cast(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS update_id",
        )
        progress, setup_jobs["orders"] = initial, partial(
            orders.stored.replace, seed_orders, note=initial.note
        )
    setup_jobs["batches"] = partial(pending_batches, updates, progress, batches)
    for batch in run_concurrently(spark, setup_jobs)["batches"]:
        merge_updates(orders, batch.updates, batch.progress.note)
    return orders.read().selectExpr(*ORDER_COLUMNS, "update_id AS last_update_id")


def refresh_delivery_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally refresh the published delivery mart to match a full rebuild from the updated orders.

    If the mart is missing, or a raw table has changed since the last run, it is first built from the raw tables.
    After that only changed orders are recomputed, which may insert, update or delete mart rows. After a full
    rebuild, here or by another job, the change log is replayed from the beginning.
    """
    inputs = Warehouse(spark, source)
    outputs = Warehouse(spark, target)
    models = Models(inputs.read)
    updates = inputs.read("order_updates")
    mart = outputs.keyed_table("fct_delivery_performance")
    initial = ChangeLogProgress(files.fingerprint(*map(models.raw, FEEDS)))
    progress = ChangeLogProgress.of(mart) or initial
    is_current = mart.exists() and progress.seed == initial.seed
    pending = pending_batches(updates, progress if is_current else initial, batches)
    if not is_current:
        mart.stored.replace(models.fct_delivery_performance, note=initial.note)
    if pending:
        _patch_mart(mart, models, updates, pending)
    catalog.refresh_registered_tables(outputs)
    return mart.read()


@scratch_scope()
def _patch_mart(
    mart: KeyedTable, models: Models, log: DataFrame, batches: list[UpdateBatch]
) -> None:
    """For each batch, recompute the mart rows of orders whose latest update in ``log`` belongs to that batch."""
    pending = union_all(batch.updates for batch in batches)
    # The mart does not track which update produced a row, so compare against each order's full update history.
    latest = materialize(get_latest_updates(restrict(log, pending, "order_id")))
    filtered_models = _filter_sources_to_updated_orders(models, latest)
    for batch in batches:
        changed = materialize(restrict(latest, batch.updates, "update_id", NO_HOT_KEYS))
        rebuilt = filtered_models.using(
            stg_orders=stage_feed("orders", changed)
        ).fct_delivery_performance
        mart.patch(rebuilt, cleared=changed, note=batch.progress.note)


def _filter_sources_to_updated_orders(models: Models, updates: DataFrame) -> Models:
    """Filter the sources to the rows relevant to ``updates``, so each is scanned once rather than once per batch."""

    def filter_feed(feed: str, key: str) -> DataFrame:
        return materialize(
            restrict(models.staged(feed), updates, key, models.hot(key, feed))
        )

    jobs = {
        "stg_customers": partial(filter_feed, "customers", "customer_id"),
        "stg_order_payments": partial(filter_feed, "order_payments", "order_id"),
        "stg_order_reviews": partial(filter_feed, "order_reviews", "order_id"),
        "order_item_summary": lambda: materialize(models.baskets_of(updates)),
    }
    return models.using(**run_concurrently(updates.sparkSession, jobs))
