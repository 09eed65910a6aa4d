"""Binary classification metrics for any grouping of rows with is_delayed and probability columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.risk import DECISION_THRESHOLD
from latewatch.operators.running import with_running_totals

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
# The (numerator, denominator) of each rate in terms of the confusion matrix counts.
RATE_FORMULAS = {
    "accuracy": ("{tp} + {tn}", "{tp} + {fp} + {fn} + {tn}"),
    "precision": ("{tp}", "{tp} + {fp}"),
    "recall": ("{tp}", "{tp} + {fn}"),
    "f1": ("2 * {tp}", "2 * {tp} + {fp} + {fn}"),
}


def confusion_matrix_aggs(
    late_weight: str = "is_delayed", on_time_weight: str = "1 - is_delayed"
) -> list[Column]:
    """Return the tp, fp, fn and tn aggregates. The weights are SQL expressions for the order counts per row."""
    predicted_late = f"probability >= {DECISION_THRESHOLD}"
    if_branches = (
        f"{late_weight}, 0",
        f"{on_time_weight}, 0",
        f"0, {late_weight}",
        f"0, {on_time_weight}",
    )
    return [
        F.expr(f"sum(if({predicted_late}, {branches})) AS {name}")
        for name, branches in zip(CONFUSION_COLUMNS, if_branches)
    ]


def rate_expr(name: str, suffix: str = "") -> Column:
    """Compute a rate from the confusion matrix columns ending in ``suffix``, or 0 where it is undefined."""
    numerator, denominator = (
        template.format(**{column: column + suffix for column in CONFUSION_COLUMNS})
        for template in RATE_FORMULAS[name]
    )
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def with_rates(
    confusion_counts: DataFrame, names: Sequence[str] = tuple(RATE_FORMULAS)
) -> DataFrame:
    return confusion_counts.withColumns({name: rate_expr(name) for name in names})


def evaluate(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute n_late, n_on_time, the confusion matrix, the four rates and the exact roc_auc per group.

    The AUC is the fraction of (late, on-time) pairs that are ranked correctly, with ties counting half. Pairs are
    never materialized: each distinct probability only needs the cumulative count of on-time rows below it.
    """
    counts = predictions.groupBy(*by, "probability").agg(
        F.expr("count_if(is_delayed = 1) AS late"),
        F.expr("count_if(is_delayed = 0) AS on_time"),
    )
    cumulative = with_running_totals(counts, by, ["probability"], ["on_time"])
    concordant_pairs = "sum(late * (on_time_through - on_time / 2))"
    group_metrics = cumulative.groupBy(*by).agg(
        F.expr("sum(late) AS n_late"),
        F.expr("sum(on_time) AS n_on_time"),
        *confusion_matrix_aggs("late", "on_time"),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(late)) * sum(on_time)) AS roc_auc"
        ),
    )
    return with_rates(group_metrics)
