"""Ingestion of CSV files with no declared schema: column names come from headers and types are inferred."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from latewatch.functions import csv
from latewatch.functions.parsing import parse_as
from latewatch.operators.frames import create_literal_df, union_all
from latewatch.plans.ingest import rejected_records, with_load_status
from latewatch.session import run_concurrently
from latewatch.sources.delivery import read_delivery
from latewatch.sources.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP_NTZ
from latewatch.sources.scratch import materialize, scratch_scope
from latewatch.sources.warehouse import Warehouse

REJECTED_UNDECLARED = "rejected_undeclared"

_PROFILE_SCHEMA = "feed string, column_name string, data_type string, n_loaded bigint, n_null bigint, n_distinct bigint"


def ingest_undeclared_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load every CSV file in ``source`` into an ``undeclared_<feed>`` table and profile each table's columns.

    A file that matches no known feed uses its stem as the feed name. Files in the same feed may have different
    columns. Columns with "date" or "timestamp" in their name are parsed as timestamps; others are inferred as bigint
    or double if all their values parse, and as string otherwise. Invalid records go to ``rejected_undeclared``, as do
    all records from a file that lacks a single header with unique column names.
    """
    outputs = Warehouse(spark, target)
    with scratch_scope():
        delivery = read_delivery(spark, source, feeds=None)
        records, headers = _validate_headers(delivery.records)
        status_df = with_load_status(records)
        loaded = status_df.filter("verdict = 'loaded'")
        schemas = _infer_schemas(headers, loaded)
        write_tasks = {
            feed: partial(_load_feed, loaded, feed, types, outputs)
            for feed, types in schemas.items()
        }
        write_tasks[None] = partial(
            outputs.table(REJECTED_UNDECLARED).replace,
            rejected_records(status_df, delivery.unread),
        )
        tables = run_concurrently(spark, write_tasks)
    profiles = (
        _profile_table(tables[feed], feed, list(types))
        for feed, types in schemas.items()
    )
    profile_df = union_all([create_literal_df(spark, [], _PROFILE_SCHEMA), *profiles])
    report_df = profile_df.join(tables[None].groupBy("feed").count(), "feed", "left")
    return report_df.selectExpr(
        "feed",
        "column_name",
        "data_type",
        "n_loaded",
        "coalesce(count, 0) AS n_rejected",
        "n_null",
        "n_distinct",
    )


def sanitize_table_name(feed: str) -> str:
    """Return a filesystem-safe table name, appending a checksum to avoid collisions if the feed name was altered."""
    sanitized = re.sub("[^a-z0-9_]", "_", feed.lower())[:100]
    return f"undeclared_{sanitized}" + (
        "" if sanitized == feed else f"_{zlib.crc32(feed.encode()):08x}"
    )


def _validate_headers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records with a ``header`` column (null if invalid), and a DataFrame with one row per valid header."""
    is_valid = csv.count_header_columns(F.col("header")) > 0
    if "header" in records.columns:
        records = records.withColumn("header", F.when(is_valid, F.col("header")))
        return records, records.filter("line_no = 1 AND header IS NOT NULL")
    column_names = F.transform(csv.split_record(F.col("line")), csv.unquote)
    candidates = (
        records.filter("line_no = 1")
        .withColumn("header", column_names)
        .filter(is_valid)
    )
    file_headers = candidates.groupBy("feed", "file_name").agg(
        F.max("header").alias("header"), F.count("*").alias("n_headers")
    )
    headers = materialize(file_headers.filter("n_headers = 1").drop("n_headers"))
    return records.join(headers, ["feed", "file_name"], "left"), headers


def _infer_schemas(
    headers: DataFrame, loaded: DataFrame
) -> dict[str, dict[str, DataType]]:
    """Infer each feed's column types in a single pass over all values, preserving header order."""
    fields_df = loaded.select(
        "feed", F.inline(F.arrays_zip("header", "fields")).alias("name", "field")
    )
    text = csv.unquote(F.col("field"))
    type_rank = F.when(text.isNull(), None)
    for rank, data_type in enumerate((BIGINT, DOUBLE, TEXT)):
        type_rank = type_rank.when(parse_as(text, data_type).isNotNull(), rank)
    positions_df = headers.select(
        "feed", F.posexplode("header").alias("position", "name")
    )
    combined_df = positions_df.unionByName(
        fields_df.select("feed", "name", type_rank.alias("needs")),
        allowMissingColumns=True,
    )
    columns_df = combined_df.groupBy("feed", "name").agg(
        F.min("position").alias("position"), F.max("needs").alias("needs")
    )
    schemas = defaultdict(dict)
    for feed, _, name, rank in sorted(
        columns_df.select("feed", "position", "name", "needs").collect()
    ):
        is_timestamp = "date" in name or "timestamp" in name
        schemas[feed][name] = (
            TIMESTAMP_NTZ
            if is_timestamp
            else DOUBLE if rank is None else (BIGINT, DOUBLE, TEXT)[rank]
        )
    return schemas


def _load_feed(
    loaded: DataFrame, feed: str, types: dict[str, DataType], outputs: Warehouse
) -> DataFrame:
    columns, seen_names = [], set()
    for name, data_type in types.items():
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        # Spark column names are case-insensitive, so add a suffix to names that differ only by case.
        while name.lower() in seen_names:
            name += "_"
        seen_names.add(name.lower())
        columns.append(parse_as(csv.unquote(field), data_type).alias(name))
    return outputs.table(sanitize_table_name(feed)).replace(
        loaded.filter(F.col("feed") == feed).select(columns)
    )


def _profile_table(df: DataFrame, feed: str, column_names: list[str]) -> DataFrame:
    aliased_df = df.toDF(*(f"column{index}" for index in range(len(column_names))))
    dtypes = [dtype.removesuffix("_ntz") for _, dtype in df.dtypes]
    profile_exprs = [
        F.struct(
            F.lit(feed),
            F.lit(name),
            F.lit(dtype),
            F.count("*"),
            F.count_if(F.isnull(alias)),
            F.count_distinct(alias),
        )
        for name, dtype, alias in zip(column_names, dtypes, aliased_df.columns)
    ]
    profile_array = F.array(
        *(expr.cast(f"struct<{_PROFILE_SCHEMA}>") for expr in profile_exprs)
    )
    return aliased_df.agg(profile_array.alias("rows")).select(F.inline("rows"))
