"""Column expressions that map a delay probability to a prediction and a risk level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
# Minimum probability for each risk level: low, medium and high.
RISK_LEVELS = {"baixo": 0.0, "medio": 0.4, "alto": 0.7}
PREDICTION_COLUMNS = ("delay_probability", "is_delayed_prediction", "risk_level")


def is_probability(value: Column) -> Column:
    """Return whether ``value`` is in [0, 1]; false for NaN."""
    return value.between(0.0, 1.0)


def predicted_late(probability: Column) -> Column:
    return probability >= DECISION_THRESHOLD


def risk_level(probability: Column) -> Column:
    level = F.lit(None).cast("string")
    for name, threshold in RISK_LEVELS.items():
        level = F.when(probability >= threshold, name).otherwise(level)
    return level


def prediction_columns(probability: Column) -> list[Column]:
    """Return the probability to four decimals, prediction and risk level. The last two use the unrounded value."""
    columns = (
        F.bround(probability, 4),
        predicted_late(probability),
        risk_level(probability),
    )
    return [column.alias(name) for column, name in zip(columns, PREDICTION_COLUMNS)]
