"""Model features. Only data available at purchase time is used, to prevent label leakage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.errors import SettingError
from latewatch.sources.schemas import ORDER_FEATURES, TEXT
from latewatch.sources.warehouse import Warehouse

FEATURES = tuple(ORDER_FEATURES.names)
NUMERIC = tuple(column.name for column in ORDER_FEATURES if column.dataType != TEXT)
CATEGORICAL = tuple(column.name for column in ORDER_FEATURES if column.dataType == TEXT)
LABEL = "is_delayed"
SEED = 42


def is_complete() -> Column:
    """Check that a row has no missing features. NaN and infinity count as missing; an empty string does not."""
    finite_checks = [f"abs(double({name})) < double('inf')" for name in NUMERIC]
    return F.expr(
        " AND ".join([*(f"{name} IS NOT NULL" for name in FEATURES), *finite_checks])
    )


def with_feature_overrides(df: DataFrame, overrides: Mapping[str, object]) -> DataFrame:
    """Set the features in ``overrides`` to constant values in every row. Numeric values may be given as strings."""
    if unknown := [name for name in overrides if name not in FEATURES]:
        raise SettingError(
            f"there is no feature {', '.join(unknown)}; there are {', '.join(FEATURES)}"
        )
    try:
        typed_overrides = {
            name: float(value) if name in NUMERIC else str(value)
            for name, value in overrides.items()
        }
    except ValueError as error:
        raise SettingError(f"a numeric feature needs a number: {error}") from error
    return df.withColumns(
        {name: F.lit(value) for name, value in typed_overrides.items()}
    )


def has_label() -> Column:
    return F.expr(f"{LABEL} IN (0, 1)")


def read_export(spark: SparkSession, source: str, dataset: str) -> DataFrame:
    """Read the exported rows of one dataset: 'reference' for training data or 'current' for production data."""
    return (
        Warehouse(spark, source)
        .read("feature_exports")
        .filter(F.col("dataset") == dataset)
    )


def read_labelled_export(
    spark: SparkSession, source: str, dataset: str = "reference"
) -> DataFrame:
    """Read the exported rows that have complete features and a valid label, for training or evaluation."""
    return read_export(spark, source, dataset).filter(is_complete() & has_label())


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute balanced class weights, so that late and on-time training rows have the same total weight."""
    class_counts = (
        read_labelled_export(spark, source)
        .groupBy(LABEL)
        .agg(F.count("*").alias("n_rows"))
    )
    window = Window.partitionBy()
    n_rows = F.col("n_rows")
    n_total = F.sum("n_rows").over(window)
    return class_counts.withColumns(
        {
            "share": n_rows / n_total,
            "weight": n_total / (n_rows * F.count("*").over(window)),
        }
    )
