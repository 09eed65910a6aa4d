"""Ingest a delivery of CSV files into the seven typed raw tables.

Records with invalid quoting or the wrong field count are rejected and stored with their file name. All other
records are loaded, including duplicates; unparseable timestamps and numbers are set to null and counted.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from latewatch.errors import DeliveryError
from latewatch.functions import csv
from latewatch.functions.parsing import parse_as
from latewatch.functions.text import to_sql_literals
from latewatch.operators.frames import create_literal_df, union_all
from latewatch.session import run_concurrently
from latewatch.sources.delivery import read_delivery
from latewatch.sources.schemas import FEEDS, OPTIONAL_COLUMNS, TEXT
from latewatch.sources.scratch import scratch_scope
from latewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_RECORDS = "rejected_records"

# Required fields per feed, in the order assumed for records without a header.
FEED_FIELDS = {
    feed: [name for name in schema.names if name not in OPTIONAL_COLUMNS]
    for feed, schema in FEEDS.items()
}


class LoadResult(NamedTuple):
    """The rows written for a feed and the number of values that failed to parse."""

    rows: DataFrame
    n_unreadable: int


def classify_records(
    records_df: DataFrame, feeds: Sequence[str] = tuple(FEEDS)
) -> DataFrame:
    """Filter records to ``feeds`` and add ``fields`` and ``verdict`` (loaded, rejected or skipped).

    If records include their file's header, fields are resolved by name, so files may reorder columns or
    have extra ones. Raises ``DeliveryError`` if a header is missing a required field.
    """
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN array({to_sql_literals(FEED_FIELDS[feed])})"
        for feed in feeds
    )
    required_fields = F.expr(f"CASE feed {when_clauses} END")
    records_df = records_df.filter(F.col("feed").isin(*feeds))
    if "header" in records_df.columns:
        _check_headers(records_df.withColumn("required", required_fields))
    else:
        records_df = records_df.withColumn("header", required_fields)
    return with_load_status(records_df)


def with_load_status(records_df: DataFrame) -> DataFrame:
    """Add ``fields`` and ``verdict`` to records with a ``header``. A null ``line_no`` marks a known-valid record."""
    return records_df.withColumn("fields", csv.split_record(F.col("line"))).selectExpr(
        "*",
        """CASE WHEN line_no IS NULL THEN 'loaded'
                WHEN line_no = 1 OR line IS NULL OR line = '' THEN 'skipped'
                WHEN array_size(fields) = array_size(header) THEN 'loaded'
                ELSE 'rejected' END AS verdict""",
    )


def cast_to_raw_schema(
    classified_df: DataFrame, feed: str, parse_failures: Observation | None = None
) -> DataFrame:
    """Cast the valid records of ``feed`` to its raw schema. ``parse_failures`` counts the unparseable values."""
    schema = FEEDS[feed]
    fields_df = classified_df.filter(
        f"feed = '{feed}' AND verdict = 'loaded'"
    ).selectExpr(
        *(
            f"get(fields, int(array_position(header, '{name}')) - 1) AS {name}"
            for name in schema.names
        )
    )
    unquoted_df = fields_df.withColumns(
        {name: csv.unquote(F.col(name)) for name in schema.names}
    )
    typed_columns = [column for column in schema if column.dataType != TEXT]
    parsed_df = unquoted_df.withColumns(
        {
            column.name: parse_as(F.col(column.name), column.dataType)
            for column in typed_columns
        }
        | {f"{column.name}_text": F.col(column.name) for column in typed_columns}
    )
    if parse_failures:
        failure_terms = "".join(
            f" + count({column.name}_text) - count({column.name})"
            for column in typed_columns
        )
        parsed_df = parsed_df.observe(parse_failures, F.expr(f"0{failure_terms} AS n"))
    return parsed_df.selectExpr(*schema.names)


def rejected_records(
    classified_df: DataFrame, skipped_files: Mapping[str, str]
) -> DataFrame:
    """Return rejected records with their location, reason and raw text, plus one row per skipped file."""
    for file_name, reason in skipped_files.items():
        log.warning("%s was not loaded: %s", file_name, reason)
    skipped_df = create_literal_df(
        classified_df.sparkSession,
        skipped_files.items(),
        "file_name string, reason string",
    )
    rejected_df = classified_df.filter("verdict = 'rejected'").selectExpr(
        "feed",
        "file_name",
        "bigint(line_no) AS line_no",
        "if(fields IS NULL, 'invalid quoting', 'wrong field count') AS reason",
        "line",
    )
    return rejected_df.unionByName(skipped_df, allowMissingColumns=True)


@scratch_scope()
def load_feeds(
    source: str,
    raw: Warehouse,
    feeds: Sequence[str] = tuple(FEEDS),
    rejects: str = REJECTED_RECORDS,
) -> dict[str, LoadResult]:
    """Overwrite the raw tables of ``feeds`` and the ``rejects`` table with the delivery in ``source``."""
    delivery = read_delivery(raw.spark, source, feeds)
    classified_df = classify_records(delivery.records, feeds)

    def load_feed(feed: str) -> LoadResult:
        parse_failures = Observation()
        written_df = raw.table(f"raw_{feed}").replace(
            cast_to_raw_schema(classified_df, feed, parse_failures)
        )
        return LoadResult(written_df, parse_failures.get["n"])

    rejects_task = {
        rejects: lambda: raw.table(rejects).replace(
            rejected_records(classified_df, delivery.unread)
        )
    }
    results = run_concurrently(
        raw.spark, rejects_task | {feed: partial(load_feed, feed) for feed in feeds}
    )
    return {feed: results[feed] for feed in feeds}


def ingest_csv_folder(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite all seven raw tables with the delivery in ``source`` and return load counts per feed.

    Malformed records go to ``rejected_records``, which also lists CSV files that match no feed; load those with
    ``ingest_undeclared_csv``. If the folder has no feed files, the job fails without changing any table.
    """
    raw = Warehouse(spark, target)
    load_counts_df = union_all(
        result.rows.selectExpr(
            f"'{feed}' AS feed",
            "count(*) AS n_loaded",
            f"{result.n_unreadable}L AS n_unreadable",
        )
        for feed, result in load_feeds(source, raw).items()
    )
    rejected_counts_df = raw.read(REJECTED_RECORDS).groupBy("feed").count()
    return load_counts_df.join(rejected_counts_df, "feed", "left").selectExpr(
        "feed", "n_loaded", "coalesce(count, 0) AS n_rejected", "n_unreadable"
    )


def ingest_feed(
    spark: SparkSession, source: str, feed: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw table of a single feed and return its rows. Malformed records go to rejected_<feed>."""
    if feed not in FEEDS:
        raise DeliveryError(f"{feed!r} is none of the feeds {', '.join(FEEDS)}")
    return load_feeds(source, Warehouse(spark, target), [feed], f"rejected_{feed}")[
        feed
    ].rows


def ingest_orders_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the order files. Columns with date-like names are parsed as timestamps; invalid dates become null."""
    return ingest_feed(spark, source, "orders", target)


def ingest_reviews_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the review files. Comments are preserved verbatim, without truncation."""
    return ingest_feed(spark, source, "order_reviews", target)


def _check_headers(records_df: DataFrame) -> None:
    headers_df = records_df.filter("line_no = 1").selectExpr(
        "file_name", "array_except(required, coalesce(header, array())) AS missing"
    )
    if (
        invalid_header := headers_df.filter("array_size(missing) > 0")
        .orderBy("file_name")
        .first()
    ):
        raise DeliveryError(
            f"the header of {invalid_header.file_name} lacks {', '.join(invalid_header.missing)}"
        )
