"""Run streaming queries with exactly-once table writes.

Spark replays the last micro-batch on restart. Writes are idempotent: each table records its last committed batch
and skips it on replay, so no rows are lost or duplicated. Checkpoints are stored next to the tables, in ``_progress``.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from latewatch.session import is_local
from latewatch.sources.scratch import materialize, scratch_scope
from latewatch.sources.warehouse import Warehouse

# The streams accept arbitrarily late rows, so keys are never evicted. RocksDB keeps that state on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count is only needed for metrics and costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Without an ``interval``, the query processes the available files and stops; rerun it to pick up new ones.
    With an interval such as "30 seconds", it polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    target: Warehouse,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Run a streaming query, calling ``write_batch`` with each micro-batch of ``stream_df`` and its batch id."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Materializing updates the streaming state once, however many tables write or skip the batch. The batch
            # is read back in the caller's session, because a stateful stream's session disables adaptive execution.
            write_batch(materialize(batch_df, target.spark), batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _stream_start_lock, _apply_state_store_defaults(target.spark):
        query = writer.option(
            "checkpointLocation", target.path(f"_progress/{checkpoint_name}")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each partition opens its own state stores, and adaptive execution cannot coalesce those partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
