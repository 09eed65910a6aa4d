"""Deterministic stratified splits that any job can reproduce from the same data without persisting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.ml.features import FEATURES, LABEL, SEED, has_label, is_complete
from latewatch.operators.joins import lookup_join
from latewatch.operators.sampling import with_random_row_number
from latewatch.plans.models import load_delivery_mart
from latewatch.sources.scratch import materialize

TEST_FRACTION = 0.2
NUM_FOLDS = 5


def select_trainable_rows(mart_df: DataFrame) -> DataFrame:
    """Select the order id, features and label of labelled rows with complete features.

    Training snapshots have no ids, so a surrogate key groups rows that differ only in payment features into one order.
    """
    if "order_id" not in mart_df.columns:
        key_cols = [name for name in FEATURES if not name.startswith("payment_")]
        mart_df = mart_df.withColumn("order_id", F.xxhash64(*key_cols))
    return mart_df.filter(is_complete() & has_label()).selectExpr(
        "order_id", *FEATURES, LABEL
    )


def assign_order_splits(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return one row per order with its ``split`` and, for training orders, its ``cv_fold``.

    The mart repeats an order per payment and review, so splitting by order prevents leakage between the
    training and test sets.
    """
    orders_df = df.groupBy("order_id").agg(
        F.max(LABEL).alias(LABEL), F.count("*").alias("n_rows")
    )
    return with_split(orders_df, "order_id", seed)


def with_split(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add a stratified 80/20 train/test ``split`` and a ``cv_fold`` for training rows. ``key`` must be unique."""
    is_test = f"position <= round({TEST_FRACTION} * group_size)"
    return with_random_row_number(df, key, LABEL, seed).selectExpr(
        *df.columns,
        f"if({is_test}, 'test', 'train') AS split",
        f"if({is_test}, NULL, int((group_size - position) % {NUM_FOLDS} + 1)) AS cv_fold",
    )


def split_dataset(mart_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the trainable rows of ``mart_df``, each with its order's split and fold."""
    trainable_df = materialize(select_trainable_rows(mart_df))
    splits_df = assign_order_splits(trainable_df, seed).select(
        "order_id", "split", "cv_fold"
    )
    return lookup_join(trainable_df, splits_df, "order_id", "inner")


def with_folds(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Assign each row a ``cv_fold``, stratified by label. ``key`` must be unique."""
    numbered_df = with_random_row_number(df, key, LABEL, seed)
    return numbered_df.selectExpr(
        *df.columns, f"int((position - 1) % {NUM_FOLDS} + 1) AS cv_fold"
    )


def split_training_orders(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Split the trainable orders 80/20, stratified by label, and divide the training set into five folds.

    Assignment uses a hash of ``seed`` and the order id, so any other job can reproduce the same test set.
    """
    return assign_order_splits(
        select_trainable_rows(load_delivery_mart(spark, source)), seed
    )
