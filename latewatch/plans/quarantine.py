"""Quarantine raw rows that fail data quality checks, so that valid rows can feed the marts and model training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.errors import SettingError
from latewatch.functions import delay
from latewatch.operators.checks import Check, check_results, relationships
from latewatch.operators.frames import union_all
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeyFinder
from latewatch.plans.models import Models
from latewatch.plans.quality import CHECKS, raise_on_failed_checks
from latewatch.plans.staging import stage_column
from latewatch.session import run_concurrently
from latewatch.sources import files
from latewatch.sources.schemas import DOUBLE, FEEDS
from latewatch.sources.scratch import materialize, scratch_scope
from latewatch.sources.tables import CSV_WRITE_OPTIONS
from latewatch.sources.warehouse import Warehouse

KEPT = "kept"

# Rows are labeled with the first check type they fail. Order lines with unknown sellers would fail a seller mart check.
_CHECK_TYPES = ("not_null", "accepted_values", "unique", "relationships")
_ROW_CHECKS = (*CHECKS, relationships("stg_order_items", "seller_id", "stg_sellers"))
# Each feed is validated after the feeds whose valid rows it depends on.
_FEED_DEPENDENCY_LEVELS = (
    ("customers", "sellers", "products", "order_reviews"),
    ("orders",),
    ("order_items", "order_payments"),
)


def quarantine_failing_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Copy valid raw rows to ``target``, write invalid rows to quarantine_<feed>, and return counts of both.

    All rows with a duplicate key are quarantined, as are rows that reference a quarantined row. A delivered order is
    quarantined as 'fanout' if its reviews and payments would duplicate it in the delivery mart. The job fails unless
    the remaining rows pass all checks. They can also be exported to a new ``csv_folder`` for ``weekly_refresh``; that
    round trip converts empty strings to null and truncates timestamps to seconds.
    """
    raw = Warehouse(spark, source)
    clean = Warehouse(spark, target)
    if files.qualify_path(spark, raw.location) == files.qualify_path(
        spark, clean.location
    ):
        raise SettingError(
            "the target must not be the source, whose raw tables are to stay as they are"
        )
    models = Models(raw.read)
    valid = {}
    quarantined = {}
    for level in _FEED_DEPENDENCY_LEVELS:
        results = run_concurrently(
            spark,
            {
                feed: partial(_quarantine_feed, feed, models, valid, clean)
                for feed in level
            },
        )
        for feed, tables in results.items():
            valid[feed], quarantined[feed] = tables
    raise_on_failed_checks(
        clean.table("check_results").replace(
            check_results(CHECKS, Models(clean.read).named)
        )
    )
    if csv_folder:
        run_concurrently(
            spark,
            {
                feed: partial(_write_csv, valid[feed], f"{csv_folder}/{feed}")
                for feed in FEEDS
            },
        )
    outcomes_df = union_all(
        df.select(F.lit(f"raw_{feed}").alias("source"), "outcome")
        for feed in FEEDS
        for df in (valid[feed].withColumn("outcome", F.lit(KEPT)), quarantined[feed])
    )
    return outcomes_df.groupBy("source", "outcome").agg(F.count("*").alias("n_rows"))


@scratch_scope()
def _quarantine_feed(
    feed: str, models: Models, kept: dict[str, DataFrame], clean: Warehouse
) -> list[DataFrame]:
    """Validate a feed against the upstream rows in ``kept``, then write and return its valid and quarantined rows."""
    df, hot_keys, outcome = (
        models.raw(feed),
        HotKeyFinder(models.raw),
        F.when(F.lit(False), KEPT),
    )

    def join_match_flag(key: str, keys_df: DataFrame) -> Column:
        nonlocal df
        flag = f"_found{len(df.columns)}"
        df = lookup_join(
            df,
            keys_df.toDF(key).distinct().withColumn(flag, F.lit(True)),
            key,
            hot=hot_keys(key, feed),
        )
        return F.col(flag).isNotNull()

    def fails_check(check: Check) -> Column:
        if check.kind == "unique":
            duplicate_keys_df = (
                models.raw(feed).groupBy(check.column).count().filter("count > 1")
            )
            return join_match_flag(check.column, duplicate_keys_df.drop("count"))
        if check.kind == "relationships":
            return ~join_match_flag(
                check.column,
                kept[check.parent.removeprefix("stg_")].select(check.parent_column),
            )
        value = stage_column(feed, check.column)
        return (
            value.isNull()
            if check.kind == "not_null"
            else ~value.cast("string").isin(*check.accepted)
        )

    feed_checks = (check for check in _ROW_CHECKS if check.model == f"stg_{feed}")
    for check in sorted(feed_checks, key=lambda check: _CHECK_TYPES.index(check.kind)):
        outcome = outcome.when(fails_check(check), check.kind)
    if feed == "orders":
        outcome = outcome.when(
            join_match_flag(
                "order_id", _find_fan_out_orders(models, kept["order_reviews"])
            ),
            "fanout",
        )
    labeled_df = materialize(
        df.select(*FEEDS[feed].names, outcome.otherwise(KEPT).alias("outcome"))
    )
    passed = F.col("outcome") == KEPT
    outputs = {
        f"raw_{feed}": labeled_df.filter(passed).drop("outcome"),
        f"quarantine_{feed}": labeled_df.filter(~passed),
    }
    return [clean.table(name).replace(output_df) for name, output_df in outputs.items()]


def _find_fan_out_orders(models: Models, reviews_df: DataFrame) -> DataFrame:
    """Return the ids of delivered orders that would fan out when joined to ``reviews_df`` and all payments."""
    inputs = {
        "delivered": models.staged("orders").filter(delay.is_delivered()),
        "reviews": reviews_df,
        "payments": models.raw("order_payments"),
    }
    tagged_df = union_all(
        df.select("order_id", F.lit(side).alias("side")) for side, df in inputs.items()
    )
    counts_df = tagged_df.groupBy("order_id").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in inputs)
    )
    return counts_df.filter(
        "delivered > 0 AND (reviews > 1 OR (reviews = 1 AND payments > 1))"
    ).select("order_id")


def _write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV without scientific notation or fractional seconds, since ingestion accepts neither."""
    double_columns = [
        column.name for column in rows.schema if column.dataType == DOUBLE
    ]
    formatted = {
        name: F.when(F.col(name).isNotNull(), F.format_string("%.17f", name))
        for name in double_columns
    }
    options = CSV_WRITE_OPTIONS | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    rows.withColumns(formatted).write.options(**options).csv(folder)
