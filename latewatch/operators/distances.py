"""Per-column distances between the distributions of a reference sample and a current sample.

All distances are computed from counts per distinct value, so even a heavily skewed value is a single row.
Numeric values are stored in ``number`` and categorical values in ``text``. Null, NaN and infinity are not
counted, but produce a row with zero counts so that empty columns still appear in the output.

Throughout, ``p`` and ``q`` are a value's relative frequencies in the reference and current samples, and ``mass``
is the sum of the values in a set of reference rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.text import quote_name, quote_text
from latewatch.operators.frames import create_literal_df
from latewatch.operators.running import with_running_totals

# Lower bound on the reference standard deviation used to normalize the Wasserstein distance.
MIN_STDDEV = 0.001

# One value's contribution to the Jensen-Shannon divergence, in nats.
_JS_DIVERGENCE_EXPR = "(if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))) / 2"


def unpivot_columns(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``df`` to long format: column_name, number, text and n, which is 0 for a missing value."""
    stack_args = [
        f"{quote_text(name)}, double({quote_name(name)}), string(NULL)"
        for name in numeric_cols
    ]
    stack_args += [
        f"{quote_text(name)}, double(NULL), string({quote_name(name)})"
        for name in categorical_cols
    ]
    unpivoted = df.selectExpr(
        *by,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, number, text)",
    )
    cleaned = unpivoted.selectExpr(
        *by,
        "column_name",
        "if(abs(number) < double('inf'), number, NULL) AS number",
        "text",
    )
    return cleaned.selectExpr("*", "int(number IS NOT NULL OR text IS NOT NULL) AS n")


def count_values(unpivoted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``unpivot_columns`` to one count per ``by`` group, column and value."""
    return unpivoted.groupBy(*by, "column_name", "number", "text").agg(
        F.sum("n").alias("n")
    )


def compare_distributions(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare two outputs of ``unpivot_columns`` for each ``by`` group and each of ``columns``.

    Returns n_reference, n_current, n_values (distinct across both samples) and the following metrics, which are
    null if either sample is empty. Spark prunes any that the caller does not select.

    - jensen_shannon and chi_square, for any column;
    - area and ks_statistic, the area and the maximum gap between the two CDFs of a numeric column;
    - wasserstein, which is that area normalized by the reference standard deviation.
    """
    cumulative = with_running_totals(
        _align_value_counts(reference, current, columns, by).selectExpr(
            "*", "coalesce(ref * number, 0) AS mass"
        ),
        [*by, "column_name"],
        ["number", "text"],
        amounts=["ref", "cur", "mass"],
        rising=["number"],
    )
    # Use a null size for an empty sample so that every metric evaluates to null.
    with_sizes = cumulative.selectExpr(
        "*", "nullif(ref_total, 0) AS ref_size", "nullif(cur_total, 0) AS cur_size"
    )
    frequencies = with_sizes.selectExpr(
        "*",
        "ref / ref_size AS p",
        "cur / cur_size AS q",
        "abs((ref_through - ref) / ref_size - (cur_through - cur) / cur_size) AS gap_below",
    )
    stddev = "sqrt(sum(p * pow(number - mass_total / ref_size, 2)))"
    area = "sum(gap_below * coalesce(number - number_before, 0))"
    return frequencies.groupBy(*by, "column_name").agg(
        F.expr("sum(ref) AS n_reference"),
        F.expr("sum(cur) AS n_current"),
        F.expr("count_if(ref + cur > 0) AS n_values"),
        F.expr(f"{area} AS area"),
        F.expr(f"{area} / greatest({stddev}, {MIN_STDDEV}) AS wasserstein"),
        F.expr("max(gap_below) AS ks_statistic"),
        F.expr(f"sqrt(abs(sum({_JS_DIVERGENCE_EXPR}))) AS jensen_shannon"),
        # Pearson's chi-square statistic, simplified for a two-row contingency table.
        F.expr(
            "sum(pow(p - q, 2) * ref_size * cur_size / nullif(ref + cur, 0)) AS chi_square"
        ),
    )


def _align_value_counts(
    reference: DataFrame, current: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per value, with its count in the reference (ref) and in the current sample (cur)."""
    combined = reference.selectExpr("*", "true AS is_reference").union(
        current.selectExpr("*", "false")
    )
    if not by:
        placeholders = create_literal_df(
            combined.sparkSession, [(name,) for name in columns], "column_name string"
        )
        combined = combined.unionByName(placeholders, allowMissingColumns=True)
    return combined.groupBy(*by, "column_name", "number", "text").agg(
        F.expr("count_if(n = 1 AND is_reference) AS ref"),
        F.expr("count_if(n = 1 AND NOT is_reference) AS cur"),
    )


def jensen_shannon_by_group(
    reference: DataFrame, current: DataFrame, group_col: str
) -> DataFrame:
    """Compute the Jensen-Shannon distance between each group's categorical value counts and a shared reference.

    Returns n_current, n_unseen and score. The reference is not replicated per group: values missing from a group
    contribute in proportion to their reference frequency, so only their total frequency is needed.
    """
    reference_sizes = reference.groupBy("column_name").agg(
        F.expr("nullif(sum(n), 0) AS ref_size")
    )
    frequencies = (
        with_running_totals(current, [group_col, "column_name"], ["text"], ["n"])
        .join(
            reference.selectExpr("column_name", "text", "n AS ref"),
            ["column_name", "text"],
            "left",
        )
        # Safe to broadcast: one row per compared column.
        .join(F.broadcast(reference_sizes), "column_name", "left")
        .selectExpr(
            "*", "coalesce(ref, 0) / ref_size AS p", "try_divide(n, n_total) AS q"
        )
    )
    missing_values_term = "(1 - coalesce(sum(ref), 0) / max(ref_size)) * ln(2) / 2"
    return frequencies.groupBy(group_col, "column_name").agg(
        F.expr("sum(n) AS n_current"),
        F.expr("sum(if(ref IS NULL, n, 0)) AS n_unseen"),
        F.expr(
            f"sqrt(abs(sum({_JS_DIVERGENCE_EXPR}) + {missing_values_term})) AS score"
        ),
    )


def wasserstein_by_group(
    reference: DataFrame, current: DataFrame, group_col: str
) -> DataFrame:
    """Compute the normalized Wasserstein distance between each group's numeric value counts and a shared reference.

    Returns n_current and score. The reference is not replicated per group. The distance equals the area between
    the two quantile functions, and a current value x is its group's quantile over one CDF span. Its contribution,
    the integral of |reference quantile - x| over that span, follows from the cumulative reference mass at
    three ranks: the two bounds of the span, and the rank at which the reference crosses x.
    """
    span_bounds = _locate_span_bounds(
        _compute_cdf_spans(reference, current, group_col), group_col
    )
    mass_at_rank = (
        "step_before.mass - (step_before.last_rank - rank) * step_before.number"
    )
    # Signed integral from the crossing rank (passing_rank) to this bound; negative if the bound comes first.
    integral = f"sign(rank - passing_rank) * ({mass_at_rank} - passing_mass - number * (rank - passing_rank))"
    stddev = f"greatest(sqrt(max(squares_total / ref_size)), {MIN_STDDEV})"
    return span_bounds.groupBy(group_col, "column_name").agg(
        F.expr("sum(if(side = 1, n, 0)) AS n_current"),
        F.expr(f"abs(sum(side * {integral} / ref_size)) / {stddev} AS score"),
    )


def _compute_cdf_spans(
    reference: DataFrame, current: DataFrame, group_col: str
) -> DataFrame:
    """Union both samples and add the cumulative reference count and mass at or below each value.

    Each current value also gets its CDF span: the fractions of its group strictly below it, and at or below it.
    """
    spans = with_running_totals(
        current, [group_col, "column_name"], ["number"], ["n"]
    ).selectExpr(
        group_col,
        "column_name",
        "number",
        "n",
        "try_divide(n_through - n, n_total) AS span_start",
        "try_divide(n_through, n_total) AS span_end",
        "0L AS ref",
    )
    reference_counts = reference.filter("n > 0").selectExpr(
        "column_name", "number", "n AS ref"
    )
    combined = spans.unionByName(reference_counts, allowMissingColumns=True).selectExpr(
        "*", "coalesce(ref * number, 0) AS mass"
    )
    return with_running_totals(
        combined, ["column_name"], ["number", F.desc("ref")], ["ref", "mass"]
    )


def _locate_span_bounds(cdf_spans: DataFrame, group_col: str) -> DataFrame:
    """Map the start (side -1) and end (side 1) of each span to a ``rank`` in the reference.

    Bounds are sorted by rank among the reference values (side 0); ``step_before`` is the CDF step containing each.
    """
    breakpoints = cdf_spans.selectExpr(
        "*", "explode(if(ref > 0, array(0), array(-1, 1))) AS side"
    ).selectExpr(
        group_col,
        "column_name",
        "number",
        "n",
        "side",
        "ref_through AS passing_rank",
        "mass_through AS passing_mass",
        "nullif(ref_total, 0) AS ref_size",
        "if(side = 0, ref_through - ref, if(side < 0, span_start, span_end) * ref_total) AS rank",
        "if(side = 0, struct(ref_through AS last_rank, mass_through AS mass, number), NULL) AS step",
        "if(side = 0, ref * pow(number - mass_total / ref_total, 2), 0) AS squares",
    )
    cumulative = with_running_totals(
        breakpoints,
        ["column_name"],
        ["rank", F.abs("side")],
        ["squares"],
        rising=["step"],
    )
    return cumulative.filter("side <> 0")
