"""Sensitivity analysis of late-delivery risk to an order's numeric features, mainly the promised delivery time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.errors import SettingError
from latewatch.functions.risk import RISK_LEVELS, predicted_late, risk_level
from latewatch.ml.features import FEATURES, is_complete, with_feature_overrides
from latewatch.ml.models import load_serving_model, with_probability
from latewatch.ml.requests import validate_requests
from latewatch.ml.scoring import BASELINE_ORDER
from latewatch.operators.sizing import get_shuffle_partitions

PROMISED_DAYS = tuple(range(1, 61))

_SWEEP_FEATURE = "estimated_delivery_days"


def what_if_promised_days(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    promised_days: Sequence[int] = PROMISED_DAYS,
    order: Mapping[str, object] | None = None,
    one_order: bool = False,
) -> DataFrame:
    """Score every valid logged request for each value of ``promised_days`` and aggregate the risk by state.

    ``order`` overrides other features in all requests, such as order_total_value, avg_freight_value, n_items and
    payment_installments. With ``one_order``, it instead defines a single order to score, whose numeric features
    default to those of the baseline order.
    """
    classifier = load_serving_model(spark, model, source)
    if one_order:
        orders_df = with_feature_overrides(
            spark.range(1), {**BASELINE_ORDER, **(order or {})}
        )
        if missing_features := [
            name for name in FEATURES if name not in orders_df.columns
        ]:
            raise SettingError(f"the order needs its {', '.join(missing_features)}")
    else:
        orders_df = with_feature_overrides(
            validate_requests(spark, source).filter("status = 'valid'"), order or {}
        )
    fixed_features = [name for name in FEATURES if name != _SWEEP_FEATURE]
    # Deduplicate to score identical orders once. Repartition before exploding, as Spark cannot estimate per-row cost.
    distinct_df = (
        orders_df.groupBy(fixed_features)
        .count()
        .repartition(get_shuffle_partitions(spark))
    )
    sweep_df = distinct_df.withColumn(
        "promised_days", F.explode(F.lit(sorted(set(promised_days))).cast("array<int>"))
    )
    scored_df = with_probability(
        classifier,
        sweep_df.withColumn(_SWEEP_FEATURE, F.col("promised_days")).filter(
            is_complete()
        ),
    )

    probability = F.col("probability")
    weight = F.col("count")
    conditions = {"predicted_late": predicted_late(probability)} | {
        name: risk_level(probability) == name for name in RISK_LEVELS
    }
    return scored_df.groupBy("customer_state", "promised_days").agg(
        F.sum(weight).alias("n_requests"),
        (F.sum(probability * weight) / F.sum(weight)).alias("mean_probability"),
        *(
            F.sum(F.when(condition, weight).otherwise(0)).alias(f"n_{name}")
            for name, condition in conditions.items()
        ),
    )
