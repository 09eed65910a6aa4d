"""Exploratory data analysis (EDA) of the delivery mart: summary statistics for each chart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from latewatch.functions.arithmetic import clip
from latewatch.ml.features import LABEL, SEED, is_complete
from latewatch.operators import statistics
from latewatch.operators.frames import union_all
from latewatch.operators.running import with_row_number, with_running_totals
from latewatch.operators.sampling import stratified_sample
from latewatch.plans.models import DELIVERY_COLUMNS, Models, load_delivery_mart
from latewatch.reports import kpis
from latewatch.session import run_concurrently
from latewatch.sources.scratch import materialize
from latewatch.sources.tables import CsvTable
from latewatch.sources.warehouse import Warehouse

_NUMERIC_COLUMNS = (
    "delay_days",
    "total_delivery_days",
    "estimated_delivery_days",
    "order_total_value",
    "avg_freight_value",
    "n_items",
    "payment_installments",
)
DESCRIBE_COLUMNS = (*_NUMERIC_COLUMNS, "review_score")
CORRELATION_COLUMNS = (*_NUMERIC_COLUMNS, LABEL)

# Delays are clipped to this range of days and amounts to these caps, so that outliers do not
# dominate the chart scale.
DELAY_RANGE = (-15.0, 30.0)
DELAY_BINS = 45
VALUE_CAPS = {"order_total_value": 1000, "avg_freight_value": 150}

TOP_CATEGORIES = 10
MIN_STATE_ROWS = 10
SAMPLE_SIZE = 10_000
PREVIEW_ROWS = 5


def target_balance(mart: DataFrame) -> DataFrame:
    class_counts = mart.groupBy(LABEL).agg(
        F.count("*").alias("n_rows"), F.count_if(is_complete()).alias("n_complete")
    )
    global_window = Window.partitionBy()
    return class_counts.select(
        LABEL,
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(global_window)).alias("share"),
        "n_complete",
        F.try_divide("n_complete", F.sum("n_complete").over(global_window)).alias(
            "complete_share"
        ),
    )


def delay_histogram(mart: DataFrame) -> DataFrame:
    return statistics.histogram(
        mart, clip(F.col("delay_days"), *DELAY_RANGE), DELAY_BINS
    )


def review_boxplot(mart: DataFrame) -> DataFrame:
    scores = mart.filter("review_score IS NOT NULL").selectExpr(
        "delay_bucket", "double(review_score) AS value"
    )
    counts = scores.groupBy("delay_bucket", "value").agg(F.count("*").alias("n"))
    cumulative_counts = with_running_totals(counts, ["delay_bucket"], ["value"], ["n"])
    return statistics.compute_box_plot_stats(cumulative_counts, ["delay_bucket"])


def value_outliers(mart: DataFrame) -> DataFrame:
    # Capping preserves sort order, so capped and uncapped quantiles can share the same cumulative counts.
    counts = statistics.value_counts(mart, list(VALUE_CAPS))
    cap_cases = " ".join(
        f"WHEN column_name = '{name}' AND value > {cap} THEN {cap}"
        for name, cap in VALUE_CAPS.items()
    )
    cumulative_counts = with_running_totals(counts, ["column_name"], ["value"], ["n"])
    capped_df = cumulative_counts.selectExpr(
        "*", f"CASE {cap_cases} ELSE value END AS capped"
    )
    return statistics.compute_box_plot_stats(
        capped_df,
        ["column_name"],
        statistics.quantile(0.99).alias("p99"),
        value="capped",
    )


def category_counts(mart: DataFrame) -> DataFrame:
    counts = statistics.value_counts(
        mart, ["primary_product_category", "payment_type"], "string"
    )
    return (
        with_row_number(counts.filter("n > 0"), ["column_name"], [F.desc("n"), "value"])
        .filter(f"column_name = 'payment_type' OR position <= {TOP_CATEGORIES}")
        .selectExpr("column_name", "int(position) AS position", "value", "n AS n_rows")
    )


def bucket_reviews(mart: DataFrame) -> DataFrame:
    return kpis.mean_review_by_delay_bucket(
        mart.groupBy("delay_bucket").agg(*kpis.total_aggs())
    )


def state_ranking(mart: DataFrame) -> DataFrame:
    return kpis.rank_states(
        mart.groupBy("customer_state").agg(*kpis.total_aggs()), MIN_STATE_ROWS
    )


def preview(mart: DataFrame) -> DataFrame:
    return mart.orderBy(*mart.columns).limit(PREVIEW_ROWS)


class ReportSection(NamedTuple):
    """One table of the EDA report and its key columns. Sections without keys are excluded from the summary."""

    compute: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()


SECTIONS = {
    "preview": ReportSection(preview),
    "column_profile": ReportSection(statistics.column_profile, ("column_name",)),
    "describe": ReportSection(
        partial(statistics.describe, columns=DESCRIBE_COLUMNS), ("column_name",)
    ),
    "target_balance": ReportSection(target_balance, (LABEL,)),
    "delay_histogram": ReportSection(delay_histogram, ("bin",)),
    "review_by_delay_bucket": ReportSection(bucket_reviews, ("delay_bucket",)),
    "review_boxplot": ReportSection(review_boxplot, ("delay_bucket",)),
    "late_rate_by_state": ReportSection(state_ranking, ("customer_state",)),
    "correlation": ReportSection(
        partial(statistics.correlation_matrix, columns=CORRELATION_COLUMNS),
        ("column_a", "column_b"),
    ),
    "category_counts": ReportSection(category_counts, ("column_name", "value")),
    "value_outliers": ReportSection(value_outliers, ("column_name",)),
}


def eda_report(
    spark: SparkSession, source: str, target: str | None = None, sample: bool = False
) -> DataFrame:
    """Run EDA on the full delivery mart or a stratified ``sample``, and publish all result tables atomically.

    Each section is a Parquet directory within one version of ``eda_report``, so readers never mix two runs.
    Returns the published metrics as (section, item, measure, value) rows.
    """
    mart = _load_materialized_mart(spark, source)
    if sample:
        mart = materialize(stratified_sample(mart, LABEL, SAMPLE_SIZE, SEED))
    metrics = {}

    def write_section(name: str, output_dir: str) -> None:
        compute, keys = SECTIONS[name]
        df = compute(mart)
        df.write.parquet(f"{output_dir}/{name}")
        if keys:
            metrics[name] = _unpivot_section(
                name, spark.read.schema(df.schema).parquet(f"{output_dir}/{name}"), keys
            )

    Warehouse(spark, target).table("eda_report").commit(
        lambda output_dir: run_concurrently(
            spark, {name: partial(write_section, name, output_dir) for name in SECTIONS}
        )
    )
    return union_all(metrics[name] for name in SECTIONS if name in metrics)


def _load_materialized_mart(
    spark: SparkSession, source: str, columns: Sequence[str] = DELIVERY_COLUMNS
) -> DataFrame:
    return Models.published(spark, source).for_many_passes(
        "fct_delivery_performance", columns
    )


def _unpivot_section(section: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    numeric_cols = [
        column.name for column in df.schema if isinstance(column.dataType, NumericType)
    ]
    stack_pairs = [
        f"'{name}', double({name})" for name in numeric_cols if name not in keys
    ]
    return df.selectExpr(
        f"'{section}' AS section",
        f"concat_ws(' / ', {', '.join(keys)}) AS item",
        f"stack({len(stack_pairs)}, {', '.join(stack_pairs)}) AS (measure, figure)",
    ).withColumnRenamed("figure", "value")


def eda_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the delivery mart's columns: names, data types and missing values."""
    return statistics.column_profile(load_delivery_mart(spark, source))


def eda_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the mart's numeric columns."""
    return statistics.describe(
        _load_materialized_mart(spark, source, DESCRIBE_COLUMNS), DESCRIBE_COLUMNS
    )


def approx_mart_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the mart's numeric columns in bounded memory."""
    return statistics.approximate_percentiles(
        load_delivery_mart(spark, source), DESCRIBE_COLUMNS, (25, 50, 75, 99)
    )


def eda_target_balance(spark: SparkSession, source: str) -> DataFrame:
    """Report the label's class balance in the full mart and in the complete rows usable for training."""
    return target_balance(load_delivery_mart(spark, source))


def eda_delay_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count delays in 45 equal-width bins, with outliers clipped to between -15 and 30 days."""
    return delay_histogram(load_delivery_mart(spark, source, basket=False))


def eda_review_boxplot(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of review scores for each delay bucket."""
    return review_boxplot(load_delivery_mart(spark, source, basket=False))


def eda_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of the mart's numeric columns and the label, one row per column pair."""
    return statistics.correlation_matrix(
        load_delivery_mart(spark, source), CORRELATION_COLUMNS
    )


def eda_category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows for the ten most frequent product categories and for all payment types."""
    return category_counts(load_delivery_mart(spark, source))


def eda_value_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Summarize order value and freight outliers with capped box plot statistics and the uncapped 99th percentile."""
    return value_outliers(load_delivery_mart(spark, source))


def eda_stratified_sample(
    spark: SparkSession, source: str, target: str | None = None, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a reproducible stratified sample that preserves the late rate, and publish it as CSV for notebooks."""
    sample = stratified_sample(
        _load_materialized_mart(spark, source), LABEL, size, SEED
    )
    path = Warehouse(spark, target).path("delivery_sample")
    return CsvTable(spark, path, sample.schema, compression="none").replace(sample)
