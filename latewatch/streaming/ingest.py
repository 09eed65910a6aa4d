"""Streaming ingestion of CSV files into the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.plans.ingest import (
    REJECTED_RECORDS,
    classify_records,
    rejected_records,
    cast_to_raw_schema,
)
from latewatch.session import run_concurrently
from latewatch.sources.delivery import (
    CSV_FILES_GLOB,
    RECORD_TABLE,
    Delivery,
    read_csv_files,
)
from latewatch.sources.files import escape_glob
from latewatch.sources.schemas import FEEDS
from latewatch.sources.warehouse import Warehouse, file_stream_options
from latewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_LOAD_STATUSES = ("loaded", "rejected", "skipped")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_ingest_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new file to its feed's raw table exactly once, and return the load log.

    File discovery and record validation match the batch load, and invalid records go to ``rejected_records``.
    ``load_log`` counts each file's loaded, rejected and skipped records. Files must arrive atomically: write them
    elsewhere, or under a name that starts with _ or a dot, and then rename them. Existing rows of a raw table
    supplied in ``target`` are preserved.
    """
    inputs = Warehouse(spark, source)
    outputs = Warehouse(spark, target)
    load_log_table = outputs.table("load_log")

    def load_delivery(delivery: Delivery, batch_id: int) -> None:
        classified_df = classify_records(delivery.records)
        counts_df = classified_df.groupBy("feed", "file_name").agg(
            *(
                F.expr(f"count_if(verdict = '{status}') AS n_{status}")
                for status in _LOAD_STATUSES
            )
        )

        def append_feed(feed: str) -> None:
            outputs.table(f"raw_{feed}").append(
                cast_to_raw_schema(classified_df, feed), batch_id
            )

        rejected_df = rejected_records(classified_df, delivery.unread)
        writes = {
            REJECTED_RECORDS: partial(
                outputs.table(REJECTED_RECORDS).append, rejected_df, batch_id
            )
        }
        run_concurrently(
            spark, writes | {feed: partial(append_feed, feed) for feed in FEEDS}
        )
        # Write the log last, so that it only lists fully loaded files.
        load_log_table.append(counts_df, batch_id)

    def load_records(batch_df: DataFrame, batch_id: int) -> None:
        load_delivery(Delivery(batch_df, unread={}), batch_id)

    def load_files(batch_df: DataFrame, batch_id: int) -> None:
        load_delivery(
            read_csv_files(
                spark, [file.path for file in batch_df.collect()], tuple(FEEDS)
            ),
            batch_id,
        )

    if inputs.has(RECORD_TABLE):
        run_stream(
            inputs.read_stream(RECORD_TABLE, pace.files_per_batch),
            outputs,
            "load_log",
            load_records,
            pace,
        )
    else:
        # Stream only the paths of new files, up to the per-batch limit, without reading their content.
        reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = reader.options(**file_stream_options(pace.files_per_batch)).load(
            f"{escape_glob(source)}/{CSV_FILES_GLOB}"
        )
        run_stream(files_df.select("path"), outputs, "load_log", load_files, pace)
    log_by_file = load_log_table.read().groupBy("feed", "file_name")
    return log_by_file.agg(
        *(F.sum(f"n_{status}").alias(f"n_{status}") for status in _LOAD_STATUSES)
    )
