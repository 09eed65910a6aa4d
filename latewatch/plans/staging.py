"""Staging models that clean and cast each raw table, with one output row per input row.

No rows are filtered or deduplicated here. Duplicates, null IDs and invalid values are kept so that the data
quality checks can detect them. Values that fail type conversion become null and are counted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.parsing import parse_postal_prefix, parse_time
from latewatch.functions.text import clean_code, clean_name
from latewatch.operators.frames import union_all
from latewatch.sources.schemas import FEEDS, OPTIONAL_COLUMNS
from latewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ColumnTransform = Callable[[str], Column]


def _to_postal_prefix(column: str) -> Column:
    return parse_postal_prefix(F.col(column))


def _to_timestamp(column: str) -> Column:
    return parse_time(F.trim(column))


def _to_decimal(column: str) -> Column:
    return F.col(column).try_cast("decimal(18,2)")


@dataclass(frozen=True)
class StagingSpec:
    """Staging rules for one feed. Columns without a rule pass through unchanged."""

    cleaned: Mapping[str, ColumnTransform] = field(default_factory=dict)
    converted: Mapping[str, ColumnTransform] = field(default_factory=dict)
    left_out: tuple[str, ...] = ()


STAGING_SPECS = {
    "customers": StagingSpec(
        cleaned={"customer_city": clean_name, "customer_state": clean_code},
        converted={"customer_zip_code_prefix": _to_postal_prefix},
    ),
    "sellers": StagingSpec(
        cleaned={"seller_city": clean_name, "seller_state": clean_code},
        converted={"seller_zip_code_prefix": _to_postal_prefix},
    ),
    "products": StagingSpec(
        cleaned={"product_category_name": clean_name},
        converted=dict.fromkeys(
            (
                "product_weight_g",
                "product_length_cm",
                "product_height_cm",
                "product_width_cm",
            ),
            _to_decimal,
        ),
    ),
    "orders": StagingSpec(
        cleaned={"order_status": clean_name},
        converted={"order_approved_at": _to_timestamp},
    ),
    "order_items": StagingSpec(
        converted={"price": _to_decimal, "freight_value": _to_decimal}
    ),
    "order_payments": StagingSpec(
        cleaned={"payment_type": clean_name}, converted={"payment_value": _to_decimal}
    ),
    "order_reviews": StagingSpec(left_out=("review_comment_message",)),
}


def stage_feed(feed: str, raw_df: DataFrame) -> DataFrame:
    """Build the staging model for ``feed`` from a DataFrame with its raw table's columns."""
    spec = STAGING_SPECS[feed]
    missing = OPTIONAL_COLUMNS.intersection(FEEDS[feed].names).difference(
        raw_df.columns
    )
    projected_df = raw_df.selectExpr(
        *(
            (
                f"cast(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                if column.name in missing
                else column.name
            )
            for column in FEEDS[feed]
            if column.name not in spec.left_out
        )
    )
    return projected_df.withColumns(
        {name: rule(name) for name, rule in {**spec.cleaned, **spec.converted}.items()}
    )


def stage_column(feed: str, column: str) -> Column:
    """Return the staging expression for a single raw column."""
    return {**STAGING_SPECS[feed].cleaned, **STAGING_SPECS[feed].converted}.get(
        column, F.col
    )(column)


def count_conversion_failures(feed: str, raw_df: DataFrame) -> DataFrame:
    """Count the non-null input values and failed conversions for each converted column of ``feed``."""
    count_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            (F.count(name) - F.count(rule(name))).alias("n_unconverted"),
        )
        for name, rule in STAGING_SPECS[feed].converted.items()
    ]
    counts_df = raw_df.agg(F.array(*count_exprs).alias("counts"))
    return counts_df.select(F.lit(f"stg_{feed}").alias("model"), F.inline("counts"))


def staging_conversion_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the conversion failures for each converted column across all feeds."""
    warehouse = Warehouse(spark, source)
    reports = [
        count_conversion_failures(feed, warehouse.read(f"raw_{feed}"))
        for feed in STAGING_SPECS
        if STAGING_SPECS[feed].converted
    ]
    return union_all(reports)


def _stage_and_report(spark: SparkSession, source: str, feed: str) -> DataFrame:
    raw_df = Warehouse(spark, source).read(f"raw_{feed}")
    for row in count_conversion_failures(feed, raw_df).collect():
        level = logging.WARNING if row.n_unconverted else logging.INFO
        message = "%s.%s: %d of %d values could not be converted"
        log.log(
            level, message, row.model, row.column_name, row.n_unconverted, row.n_values
        )
    return stage_feed(feed, raw_df)


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Stage customers with a numeric postal prefix and normalized city and state. Log conversion failures."""
    return _stage_and_report(spark, source, "customers")


def stg_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Stage sellers like customers, with null names if the source has none. Log conversion failures."""
    return _stage_and_report(spark, source, "sellers")


def stg_products(spark: SparkSession, source: str) -> DataFrame:
    """Stage products with a normalized category and decimal weight and dimensions. Log conversion failures."""
    return _stage_and_report(spark, source, "products")


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stage orders with a normalized status and all five timestamp columns typed. Log conversion failures."""
    return _stage_and_report(spark, source, "orders")


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Stage order items with price and freight cast to decimal."""
    return stage_feed("order_items", Warehouse(spark, source).read("raw_order_items"))


def stg_order_payments(spark: SparkSession, source: str) -> DataFrame:
    """Stage payments with a normalized payment type, keeping every payment for each order."""
    return stage_feed(
        "order_payments", Warehouse(spark, source).read("raw_order_payments")
    )


def stg_order_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Stage reviews, keeping only the IDs, score and timestamp."""
    return stage_feed(
        "order_reviews", Warehouse(spark, source).read("raw_order_reviews")
    )
