"""Data drift detection between production data and the training reference.

Numeric columns use the Wasserstein distance, normalized by the reference standard deviation, and categorical
columns use the Jensen-Shannon distance. On small samples, where distances are noisy, use the significance tests.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from latewatch.errors import SourceError
from latewatch.functions.significance import chi_square_p_value, ks_p_value
from latewatch.ml.features import (
    CATEGORICAL,
    FEATURES,
    LABEL,
    NUMERIC,
    read_export,
    is_complete,
)
from latewatch.ml.requests import validate_requests
from latewatch.operators import distances
from latewatch.operators.distances import unpivot_columns, count_values
from latewatch.plans.models import load_delivery_mart
from latewatch.sources.warehouse import Warehouse, read_dataset

log = logging.getLogger(__name__)

# A column has drifted above this distance; a dataset has drifted once this share of its columns has.
DRIFT_THRESHOLD = 0.1
DATASET_DRIFT_SHARE = 0.5
# Numeric columns with at most this many distinct values are treated as categorical.
MAX_CATEGORICAL_CARDINALITY = 5
# Cardinality limit that treats every numeric column as continuous, even an empty one.
_NO_CATEGORICAL_INFERENCE = -1
SIGNIFICANCE_LEVEL = 0.05
# The asymptotic Kolmogorov-Smirnov coefficient at that level, and the minimum sample size it requires.
KS_CRITICAL_COEFFICIENT = 1.358
KS_MIN_VALUES = 30
# Rounding asinh(z) to this step changes a Wasserstein score by at most 0.003 plus 0.1% of the score.
_GRID_STEP = 0.002


def has_drifted(threshold: float = DRIFT_THRESHOLD) -> Column:
    """Return whether ``score`` exceeds the threshold; false if the score is null."""
    return F.coalesce(F.col("score") > threshold, F.lit(False))


def is_significant() -> Column:
    return F.expr(f"coalesce(p_value < {SIGNIFICANCE_LEVEL}, false)")


def with_drift_flags(
    columns: DataFrame, drift_condition: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add the drifted and dataset_drift flags. Expects one row per column, or per ``by`` group and column."""
    drifted_share = F.avg(F.col("drifted").cast("int")).over(Window.partitionBy(*by))
    return columns.withColumn("drifted", drift_condition).withColumn(
        "dataset_drift", drifted_share >= DATASET_DRIFT_SHARE
    )


def measure_drift(
    reference: DataFrame,
    current: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
    max_codes: int = MAX_CATEGORICAL_CARDINALITY,
) -> DataFrame:
    """Return one row per shared column, with its distance method, score and drift flags."""
    scores = _compare_shared_columns(reference, current, max_codes).selectExpr(
        "column_name",
        "if(is_quantity, 'wasserstein', 'jensen_shannon') AS method",
        "n_reference",
        "n_current",
        "if(is_quantity, wasserstein, jensen_shannon) AS score",
    )
    return with_drift_flags(scores, has_drifted(threshold))


def run_significance_tests(
    reference: DataFrame,
    current: DataFrame,
    max_codes: int = MAX_CATEGORICAL_CARDINALITY,
) -> DataFrame:
    """Return one row per shared column, with its test, statistic, p-value and drift flags."""
    test_stats = _compare_shared_columns(reference, current, max_codes).selectExpr(
        "*",
        "if(is_quantity, 'kolmogorov_smirnov', 'chi_square') AS test",
        "CASE WHEN is_quantity THEN ks_statistic WHEN n_values > 1 THEN chi_square END AS statistic",
    )
    numeric_p_value = ks_p_value("statistic", "n_reference", "n_current")
    p_value = F.when(F.col("is_quantity"), numeric_p_value).otherwise(
        chi_square_p_value("statistic", "(n_values - 1)")
    )
    return with_drift_flags(
        test_stats.select("column_name", "test", "statistic", p_value.alias("p_value")),
        is_significant(),
    )


def drift_between_files(
    spark: SparkSession,
    reference: str,
    current: str,
    target: str | None = None,
    threshold: float = DRIFT_THRESHOLD,
    small_samples: bool = False,
) -> DataFrame:
    """Publish the drift report for any two Parquet or CSV files, such as ``drift_reference`` and a new export.

    Set ``small_samples`` (roughly under a thousand rows) to use significance tests instead of distances.
    """
    datasets = read_dataset(spark, reference), read_dataset(spark, current)
    report = (
        run_significance_tests(*datasets)
        if small_samples
        else measure_drift(*datasets, threshold)
    )
    return publish_drift(report, Warehouse(spark, target))


def drift_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare the exported production rows with the training reference and publish the drift report.

    A column has drifted if its distance exceeds ``threshold``, and the dataset if at least half of its columns have.
    String columns, and numeric columns with at most five distinct values, are treated as categorical.
    """
    reference, current = (
        df.selectExpr(*FEATURES, LABEL)
        for df in _read_reference_and_current(spark, source)
    )
    return publish_drift(
        measure_drift(reference, current, threshold), Warehouse(spark, target)
    )


def drift_requests_vs_training(spark: SparkSession, source: str) -> DataFrame:
    """Measure drift between the valid scoring requests and the mart rows used for training."""
    training_data = load_delivery_mart(spark, source).filter(is_complete())
    valid_requests = validate_requests(spark, source).filter("status = 'valid'")
    return measure_drift(
        training_data, valid_requests, max_codes=_NO_CATEGORICAL_INFERENCE
    ).drop("method")


def drift_by_week(spark: SparkSession, source: str) -> DataFrame:
    """Measure each feature's drift from the training reference for every weekly export."""
    reference, current = _read_reference_and_current(spark, source)

    def build_distance_args(
        numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, str]:
        weekly_counts = count_values(
            unpivot_columns(current, numeric_cols, categorical_cols, ["export_date"]),
            ["export_date"],
        )
        return (
            count_values(unpivot_columns(reference, numeric_cols, categorical_cols)),
            weekly_counts,
            "export_date",
        )

    numeric_scores = distances.wasserstein_by_group(*build_distance_args(NUMERIC, ()))
    categorical_scores = distances.jensen_shannon_by_group(
        *build_distance_args((), CATEGORICAL)
    ).drop("n_unseen")
    return with_drift_flags(
        numeric_scores.unionByName(categorical_scores), has_drifted(), ["export_date"]
    )


def drift_ks_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Test numeric features for drift within each customer state, where samples are small."""
    comparison = _compare(
        *_read_reference_and_current(spark, source), NUMERIC, (), by=["customer_state"]
    )
    testable = comparison.filter(
        f"customer_state IS NOT NULL AND least(n_reference, n_current) >= {KS_MIN_VALUES}"
    )
    return testable.selectExpr(
        "customer_state",
        "column_name",
        "n_reference",
        "n_current",
        "ks_statistic",
        f"{KS_CRITICAL_COEFFICIENT} * sqrt(1 / n_reference + 1 / n_current) AS critical_value",
    ).selectExpr("*", "ks_statistic > critical_value AS drifted")


def drift_chi_square(spark: SparkSession, source: str) -> DataFrame:
    """Test whether each categorical feature's distribution differs significantly from the reference."""
    comparison = _compare(*_read_reference_and_current(spark, source), (), CATEGORICAL)
    is_testable = "n_values > 1 AND chi_square IS NOT NULL"
    test_stats = comparison.selectExpr(
        "column_name",
        f"if({is_testable}, chi_square, NULL) AS statistic",
        f"if({is_testable}, int(n_values - 1), NULL) AS degrees",
    )
    return test_stats.withColumn(
        "p_value", chi_square_p_value("statistic", "degrees")
    ).withColumn("drifted", is_significant())


def drift_significance(spark: SparkSession, source: str) -> DataFrame:
    """Detect feature and dataset drift using significance tests instead of distances."""
    reference, current = (
        df.selectExpr(*FEATURES) for df in _read_reference_and_current(spark, source)
    )
    return run_significance_tests(reference, current, _NO_CATEGORICAL_INFERENCE)


def approx_drift_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Estimate numeric drift from a few thousand bins per column, regardless of cardinality.

    Values are quantized to a grid that is fine near the reference mean and proportionally coarser further out.
    This preserves long tails, which quantile sketches would truncate.
    """
    reference, current = (
        unpivot_columns(df, NUMERIC, ())
        for df in _read_reference_and_current(spark, source)
    )
    # Safe to broadcast: one row per numeric feature.
    reference_stats = F.broadcast(
        reference.groupBy("column_name").agg(
            F.expr("avg(number) AS centre"),
            F.expr(f"greatest(stddev_pop(number), {distances.MIN_STDDEV}) AS unit"),
        )
    )
    z_score = "(number - coalesce(centre, 0)) / coalesce(unit, 1)"
    quantized_value = F.expr(
        f"sign({z_score}) * sinh(rint(asinh(abs({z_score})) / {_GRID_STEP}) * {_GRID_STEP})"
    )
    quantized_dfs = (
        df.join(reference_stats, "column_name", "left").withColumn(
            "number", quantized_value
        )
        for df in (reference, current)
    )
    comparison = distances.compare_distributions(*quantized_dfs, NUMERIC)
    scores = comparison.selectExpr(
        "column_name", "n_reference", "n_current", "area AS score"
    )
    return scores.withColumn("drifted", has_drifted())


def _read_reference_and_current(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_export(spark, source, "reference"), read_export(
        spark, source, "current"
    )


def _compare_shared_columns(
    reference: DataFrame, current: DataFrame, max_codes: int
) -> DataFrame:
    """Compare the shared columns. is_quantity marks numeric columns with more than ``max_codes`` distinct values."""
    shared_cols = [name for name in reference.columns if name in current.columns]
    if not shared_cols:
        raise SourceError("the reference and the current rows have no column in common")
    schemas = (reference.schema, current.schema)
    numeric_cols = [
        name
        for name in shared_cols
        if all(isinstance(schema[name].dataType, NumericType) for schema in schemas)
    ]
    comparison = _compare(
        reference,
        current,
        numeric_cols,
        [name for name in shared_cols if name not in numeric_cols],
    )
    return comparison.withColumn(
        "is_quantity",
        F.col("column_name").isin(numeric_cols) & (F.col("n_values") > max_codes),
    )


def _compare(
    reference: DataFrame,
    current: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    unpivoted_dfs = (
        unpivot_columns(df, numeric_cols, categorical_cols, by)
        for df in (reference, current)
    )
    return distances.compare_distributions(
        *unpivoted_dfs, [*numeric_cols, *categorical_cols], by
    )


def publish_drift(report: DataFrame, target: Warehouse) -> DataFrame:
    """Overwrite the ``drift_report`` table and log a warning if the dataset has drifted."""
    published = target.table("drift_report").replace(report)
    if drifted_rows := published.filter("drifted AND dataset_drift").collect():
        log.warning(
            "the data set has drifted in %s",
            ", ".join(sorted(row.column_name for row in drifted_rows)),
        )
    return published
