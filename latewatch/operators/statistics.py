"""Descriptive statistics over multiple columns at once.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module computes value
counts first and ranks them in parallel, so exact quantiles scale regardless of data size or skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.arithmetic import bin_index
from latewatch.operators.frames import create_literal_df
from latewatch.operators.joins import join_group_summaries
from latewatch.operators.running import with_running_totals
from latewatch.sources.scratch import materialize

# Log-scale bins preserve value order and are about 0.4% wide, so a column rarely has more than a few thousand.
_LOG_BIN_EXPR = "floor(256 * sign(value) * log1p(abs(value)))"


def value_counts(
    frame: DataFrame, columns: Sequence[str], value_type: str = "double"
) -> DataFrame:
    """Count values in one pass, as (column_name, value, n) rows. Each column also gets a null value with n = 0."""
    return (
        _unpivot_columns(frame, columns, value_type)
        .groupBy("column_name", "value")
        .agg(F.count("value").alias("n"))
    )


def _unpivot_columns(
    frame: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    """Unpivot to (column_name, value) rows, adding one null row per column so that empty columns are retained."""
    stack_args = ", ".join(
        f"'{name}', cast({name} AS {value_type})" for name in columns
    )
    unpivoted = frame.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    null_rows = [(name, None) for name in columns]
    return unpivoted.union(
        create_literal_df(
            frame.sparkSession, null_rows, f"column_name string, value {value_type}"
        )
    )


def quantile(share: float, value: str = "value") -> Column:
    """Build an exact, linearly interpolated quantile aggregate over value counts with running totals of n."""
    position = _place(share)
    lower = f"min(if(n_through > floor({position}), {value}, NULL))"
    upper = f"min(if(n_through > ceil({position}), {value}, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def _place(share: float) -> str:
    """Return the SQL expression for a quantile's 0-based position in a group's sorted values."""
    return f"({share}D * (n_total - 1))"


def describe(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls per column.

    The first pass aggregates values into narrow bins, which yields everything except the quartiles and identifies
    the bins that contain them. The second pass ranks only the values in those bins. Very little data is shuffled,
    but ``frame`` is scanned twice, so it should be read directly from files.
    """
    binned = _unpivot_columns(frame, columns, "double").selectExpr(
        "*", f"{_LOG_BIN_EXPR} AS band"
    )
    summaries = binned.groupBy("column_name", "band").agg(
        F.expr("count(value) AS n"),
        F.expr("coalesce(sum(value), 0) AS mass"),
        F.expr("var_pop(value) AS variance"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    bin_stats = materialize(
        with_running_totals(summaries, ["column_name"], ["band"], ["n", "mass"])
    )

    sum_of_squares = "sum(n * (variance + pow(try_divide(mass, n) - try_divide(mass_total, n_total), 2)))"
    moments = bin_stats.groupBy("column_name").agg(
        F.expr("sum(n) AS n"),
        F.expr("try_divide(sum(mass), sum(n)) AS mean"),
        F.expr(
            f"sqrt(try_divide(if(min(low) = max(high), 0, {sum_of_squares}), sum(n) - 1)) AS std"
        ),
        F.expr("min(low) AS min_value"),
        F.expr("max(high) AS max_value"),
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return moments.join(
        _compute_binned_quantiles(binned, bin_stats, quartiles), "column_name"
    ).select("column_name", "n", "mean", "std", "min_value", *quartiles, "max_value")


def _compute_binned_quantiles(
    binned: DataFrame, bin_stats: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per column. Bins with no target quantile collapse to their minimum and row count."""
    positions = map(_place, quantiles.values())
    is_target = " OR ".join(
        f"(n > 0 AND n_through > floor({pos}) AND n_through - n <= ceil({pos}))"
        for pos in positions
    )
    # Safe to broadcast: at most two bins per column and quantile.
    target_bins = F.broadcast(bin_stats.filter(is_target).select("column_name", "band"))
    exact = (
        binned.join(target_bins, ["column_name", "band"])
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    collapsed = bin_stats.filter(f"NOT ({is_target})").selectExpr(
        "column_name", "low AS value", "n"
    )
    ranked = with_running_totals(
        exact.union(collapsed), ["column_name"], ["value"], ["n"]
    )
    return ranked.groupBy("column_name").agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )


def compute_box_plot_stats(
    ranked: DataFrame, by: Sequence[str], *extra_aggs: Column, value: str = "value"
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group from value counts with running totals of n.

    The fences lie 1.5 interquartile ranges beyond the quartiles, with a small tolerance for floating-point
    error. ``extra_aggs`` are computed along with the quartiles.
    """
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    group_stats = ranked.groupBy(*by).agg(
        *(quantile(q, value).alias(name) for name, q in quartiles.items()), *extra_aggs
    )
    fence_offset = "(1.5 * (q3 - q1) + 1e-9)"
    is_inlier = f"{value} BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}"
    summary = (
        join_group_summaries(ranked, group_stats, by)
        .groupBy(*group_stats.columns)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"min(if({is_inlier}, {value}, NULL)) AS whisker_low"),
            F.expr(f"max(if({is_inlier}, {value}, NULL)) AS whisker_high"),
            F.expr(f"sum(if({is_inlier}, 0, n)) AS n_outliers"),
        )
    )
    extra_cols = group_stats.columns[len(by) + len(quartiles) :]
    return summary.select(
        *by, "n", *quartiles, "whisker_low", "whisker_high", "n_outliers", *extra_cols
    )


def approximate_percentiles(
    frame: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate percentiles with a relative rank error of at most 1/``accuracy``. Only small sketches are shuffled."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS n, "
        f"percentile_approx(double({name}), array({fractions}), {accuracy}) AS estimates)"
        for name in columns
    )
    return (
        frame.selectExpr(f"array({summaries}) AS summaries")
        .selectExpr("inline(summaries)")
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .selectExpr(
            "column_name", "percentile", "n", "get(estimates, place) AS estimate"
        )
    )


def histogram(frame: DataFrame, value: Column, bins: int) -> DataFrame:
    """Count the non-null ``value`` in equal-width bins from its minimum to its maximum, including empty bins.

    The last bin includes its upper edge. For a constant value, the range extends 0.5 to either side.
    """
    # Both passes read these counts from the same shuffle, so the input is computed once.
    counts = (
        frame.select(value.alias("value"))
        .groupBy("value")
        .agg(F.count("value").alias("n"))
        .filter("n > 0")
    )
    margin = "if(min(value) = max(value), 0.5, 0)"
    bounds = counts.selectExpr(
        f"struct(min(value) - {margin} AS low, max(value) + {margin} AS high)"
    ).scalar()
    low, high = F.col("span.low"), F.col("span.high")
    width = (high - low) / bins

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + index * width)

    index = F.least(
        bin_index(F.col("value"), (F.col("value") - low) / width, bin_edge),
        F.lit(bins - 1),
    )
    bin_counts = (
        counts.withColumn("span", bounds)
        .groupBy("span", index.alias("bin"))
        .agg(F.sum("n").alias("n"))
    )
    return (
        bin_counts.groupBy("span")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, n))) AS filled"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .select(
            "bin",
            bin_edge(F.col("bin")).alias("bin_start"),
            bin_edge(F.col("bin") + 1).alias("bin_end"),
            F.expr("coalesce(filled[bin], 0) AS n_rows"),
        )
    )


def correlation_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of columns, over the rows where both are non-null.

    The result is null if either column is constant on those rows, where Spark's ``corr`` would fail.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{pair_id}, {a}, {b}" for pair_id, (a, b) in enumerate(pairs)
    )
    numeric_df = frame.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    points = numeric_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
    pearson = "greatest(-1, least(1, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    correlations = (
        points.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS r"),
        )
    )
    symmetric_pairs = [
        (pair_id, *names)
        for pair_id, pair in enumerate(pairs)
        for names in sorted({pair, pair[::-1]})
    ]
    matrix = create_literal_df(
        frame.sparkSession,
        symmetric_pairs,
        "pair int, column_a string, column_b string",
    )
    return matrix.join(correlations, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n_pairs",
        "if(column_a = column_b, round(r), r) AS correlation",
    )


def column_profile(frame: DataFrame) -> DataFrame:
    """Profile each column's data type and null count. Columns with nulls are ranked by descending null count."""
    counts = ", ".join(
        f"struct({position} AS position, '{name}' AS column_name, '{data_type}' AS data_type, "
        f"count(*) AS n_rows, count({name}) AS n_present, count(*) - count({name}) AS n_missing)"
        for position, (name, data_type) in enumerate(frame.dtypes, start=1)
    )
    rank_window = Window.orderBy(F.desc("n_missing"), "position")
    return (
        frame.selectExpr(f"array({counts}) AS counts")
        .selectExpr("inline(counts)")
        .selectExpr(
            "*", "bround(try_divide(100 * n_missing, n_rows), 2) AS missing_pct"
        )
        .withColumn(
            "missing_rank",
            F.when(F.col("n_missing") > 0, F.row_number().over(rank_window)),
        )
    )
