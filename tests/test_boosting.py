"""Tests that array-based gradient boosting matches the Spark ML model. All orders are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from latewatch.ml import boosting, models
from latewatch.ml.models import (
    GradientBoosting,
    TrainingSet,
    load_model,
    save_model,
    with_probability,
)
from latewatch.sources.scratch import materialize


def orders(spark, start: int, end: int, categories: int = 40):
    def random_int_sql(seed: int, upper_bound: int) -> str:
        return f"pmod(hash(id, {seed}), {upper_bound})"

    features_df = spark.range(start, end, 1, 2).selectExpr(
        "id",
        f"{random_int_sql(1, 4000)} / 100 - 5 AS estimated_delivery_days",
        f"{random_int_sql(2, 90_000)} / 100 + 1 AS order_total_value",
        f"greatest({random_int_sql(3, 500)} / 10 - 20, 0) AS avg_freight_value",
        "1 AS n_items",
        f"{random_int_sql(4, 10)} AS payment_installments",
        f"{random_int_sql(5, 12)} + 1 AS purchase_month",
        f"{random_int_sql(6, 7)} AS purchase_day_of_week",
        f"string({random_int_sql(7, 27)}) AS customer_state",
        f"string({random_int_sql(8, 9)}) AS primary_seller_state",
        f"string({random_int_sql(9, categories)}) AS primary_product_category",
        "'boleto' AS payment_type",
    )
    risk_sql = "20 - estimated_delivery_days / 2 + avg_freight_value / 3 + int(customer_state) % 4 * 5"
    return materialize(
        features_df.selectExpr(
            "*", f"int({random_int_sql(10, 100)} < {risk_sql}) AS is_delayed"
        )
    )


def probabilities(model, df) -> np.ndarray:
    return np.array(
        [row.probability for row in sorted(with_probability(model, df).collect())],
        float,
    )


@pytest.mark.parametrize(("balanced", "categories"), [(True, 40), (False, 300)])
def test_large_training_set_uses_array_boosting_and_matches_spark_ml(
    spark, tmp_path, monkeypatch, balanced, categories
):
    training_set = TrainingSet.of(orders(spark, 0, 110_000, categories))
    estimator = GradientBoosting(balanced, trees=10)
    test_df = orders(spark, -2000, 0, categories + 5).replace(7, None, "purchase_month")
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 8)
    model = estimator.fit(training_set)
    assert isinstance(model.stages[-1], boosting.BoostedTrees)
    expected = probabilities(model, test_df)

    save_model(spark, model, str(tmp_path))
    np.testing.assert_array_equal(
        probabilities(load_model(spark, str(tmp_path)), test_df), expected
    )
    monkeypatch.setattr(boosting, "task_rows", lambda spark: 5000)
    np.testing.assert_array_equal(
        probabilities(estimator.fit(training_set), test_df), expected
    )
    monkeypatch.setattr(models, "MIN_ROWS_FOR_ARRAYS", training_set.size + 1)
    np.testing.assert_allclose(
        probabilities(estimator.fit(training_set), test_df), expected, atol=1e-8, rtol=0
    )
