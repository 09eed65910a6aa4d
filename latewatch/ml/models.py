"""Fit, save, load and apply the two candidate classifiers.

Each model is a standard Spark ML ``PipelineModel`` whose first stages encode the features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.errors import MissingClassError, MissingTableError
from latewatch.ml.boosting import fit_boosted_trees
from latewatch.ml.encoding import INPUTS, MAX_MODEL_INPUTS, Encoding
from latewatch.ml.features import (
    CATEGORICAL,
    FEATURES,
    LABEL,
    NUMERIC,
    SEED,
    is_complete,
)
from latewatch.operators.sampling import stratified_sample
from latewatch.operators.sizing import task_rows
from latewatch.session import run_concurrently
from latewatch.sources.scratch import checkpoint, materialize, create_scratch_folder
from latewatch.sources.tables import Table
from latewatch.sources.warehouse import Warehouse

SELECTED_MODEL = "delay_model"

_WEIGHT = "_weight"
_COLUMNS = {
    "featuresCol": INPUTS,
    "labelCol": LABEL,
    "weightCol": _WEIGHT,
    "predictionCol": "_prediction",
}
# Fitting makes hundreds of short passes. Below this row count, task launch overhead exceeds the compute time.
_MIN_ROWS_PER_TASK = 25_000
_NUMERIC_BINS = 32
# Array-based boosting costs less per row than Spark ML's but more per task. It breaks even at this many distinct rows.
MIN_ROWS_FOR_ARRAYS = 100_000


@dataclass(frozen=True)
class FitLimits:
    """Size limits for the training data. They do not apply to evaluation or scoring.

    Boosting makes 600 passes over the data, so ``max_rows`` can cap it with a sample stratified by label.
    Fitting raises an error if the features encode to more than ``max_inputs`` inputs.
    """

    max_rows: int | None = None
    max_inputs: int = MAX_MODEL_INPUTS


@dataclass(frozen=True)
class TrainingSet:
    """Deduplicated complete, labelled rows with ``_copies`` counts, plus the shared class sizes and encoding."""

    rows: DataFrame
    class_sizes: dict[int, int]
    encoding: Encoding

    @classmethod
    def of(cls, df: DataFrame, limits: FitLimits = FitLimits()) -> TrainingSet:
        """Build a training set. ``df`` is scanned several times, so it should be read directly from storage."""
        df = df.selectExpr(*FEATURES, LABEL)
        if limits.max_rows is not None:
            df = materialize(stratified_sample(df, LABEL, limits.max_rows, SEED))
        tasks = {
            "class_sizes": lambda: dict(df.groupBy(LABEL).count().collect()),
            "encoding": lambda: Encoding.learn(df, limits.max_inputs),
        }
        metadata = run_concurrently(df.sparkSession, tasks)
        if set(metadata["class_sizes"]) != {0, 1}:
            raise MissingClassError(
                "a model needs both late and punctual orders to learn from"
            )
        return cls(
            checkpoint(_laid_out(df, sum(metadata["class_sizes"].values()))), **metadata
        )

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())

    def encoded(
        self, stages: list[Estimator | Transformer], balanced: bool
    ) -> tuple[list[Transformer], DataFrame]:
        """Fit the encoding ``stages`` and return them with a DataFrame of feature vectors, labels and weights.

        The weights sum to ``size``; if ``balanced``, each class gets half of the total. The DataFrame is checkpointed
        to truncate its lineage for iterative fitting and to avoid recomputation when an executor is lost.
        """
        late_weight, on_time_weight = (
            self.size / (2 * self.class_sizes[label]) if balanced else 1.0
            for label in (1, 0)
        )
        weight = F.col("_copies") * F.when(F.col(LABEL) == 1, late_weight).otherwise(
            on_time_weight
        )
        encoder = Pipeline(stages=stages).fit(self.rows)
        return encoder.stages, checkpoint(
            encoder.transform(self.rows).select(INPUTS, LABEL, weight.alias(_WEIGHT))
        )


def _laid_out(df: DataFrame, size: int) -> DataFrame:
    """Deduplicate, repartition and sort rows by value so that the fitted model is independent of storage layout."""
    spark = df.sparkSession
    parallelism = min(
        math.ceil(size / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    n_partitions = max(
        parallelism, math.ceil(size / max(task_rows(spark), _MIN_ROWS_PER_TASK))
    )
    distinct_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    return distinct_df.repartition(n_partitions, *df.columns).sortWithinPartitions(
        df.columns
    )


@dataclass(frozen=True)
class LogisticBaseline:
    """L2-regularised logistic regression: minimises total weighted log loss plus half the squared coefficient norm."""

    name: ClassVar[str] = "baseline_logistic_regression"
    balanced: bool = True
    max_iterations: int = 1000

    def fit(self, training_set: TrainingSet) -> PipelineModel:
        encoders, encoded_df = training_set.encoded(
            training_set.encoding.indicator_stages(), self.balanced
        )
        # Spark averages the loss over the weights, so the penalty is divided by their sum as well.
        classifier = LogisticRegression(
            regParam=1 / training_set.size,
            standardization=False,
            maxIter=self.max_iterations,
            **_COLUMNS,
        )
        # Save and reload the model to drop its training summary. Otherwise the summary and its SparkSession are
        # serialised into every scoring task, which fails once the session has observed any metrics.
        path = f"{create_scratch_folder(encoded_df.sparkSession)}/classifier"
        _fit(classifier, encoded_df).save(path)
        return PipelineModel([*encoders, LogisticRegressionModel.load(path)])

    @staticmethod
    def coefficients(model: PipelineModel) -> dict[str, float]:
        """Return a fitted baseline's intercept and coefficients keyed by term, such as 'payment_type=boleto'."""
        _, indexer, *_, classifier = model.stages
        terms = [*NUMERIC, *(term for labels in indexer.labelsArray for term in labels)]
        return {
            "intercept": classifier.intercept,
            **dict(zip(terms, classifier.coefficients.toArray().tolist(), strict=True)),
        }


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted shallow trees with logistic loss."""

    name: ClassVar[str] = "gradient_boosting"
    balanced: bool = True
    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.05
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> PipelineModel:
        encoders, encoded_df = training_set.encoded(
            training_set.encoding.category_stages(), self.balanced
        )
        # Each categorical feature needs one bin per level, plus one for unseen values.
        category_bins = [
            1 + len(training_set.encoding.levels[name]) for name in CATEGORICAL
        ]
        max_bins = max(_NUMERIC_BINS, *category_bins)
        n_rows = encoded_df.count()
        if n_rows >= MIN_ROWS_FOR_ARRAYS:
            params = (self.trees, self.depth, self.learning_rate, self.seed)
            return PipelineModel(
                [
                    *encoders,
                    fit_boosted_trees(
                        encoded_df, [max_bins] * len(NUMERIC), category_bins, *params
                    ),
                ]
            )
        if n_rows < max(category_bins):
            # Spark caps bins at the row count. Duplicating rows at half weight gives enough rows at equal total weight.
            encoded_df = encoded_df.union(encoded_df).withColumn(
                _WEIGHT, F.col(_WEIGHT) / 2
            )
        classifier = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            seed=self.seed,
            maxBins=max_bins,
            **_COLUMNS,
        )
        return PipelineModel([*encoders, _fit(classifier, encoded_df)])


Candidate = LogisticBaseline | GradientBoosting
# Listed in order of preference, which breaks ties in model selection.
CANDIDATES = (LogisticBaseline(), GradientBoosting())


def _fit(
    classifier: LogisticRegression | GBTClassifier, encoded_df: DataFrame
) -> Transformer:
    return (
        classifier.setProbabilityCol("_chances")
        .setRawPredictionCol("_margins")
        .fit(encoded_df)
    )


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of a late delivery. It is null for rows with a missing feature."""
    late_probability = F.when(is_complete(), vector_to_array("_chances")[1])
    return (
        model.transform(df)
        .withColumn("probability", late_probability)
        .selectExpr(*df.columns, "probability")
    )


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, note: str = ""
) -> None:
    """Atomically save ``model`` to ``path``. Readers see the previous version until the write completes."""
    Table(spark, path).commit(model.save, note=note)


def load_model(spark: SparkSession, *paths: str) -> PipelineModel:
    """Load the latest model from the first of ``paths`` that contains one."""
    version = next(filter(None, (Table(spark, path).latest() for path in paths)), None)
    if version is None:
        raise MissingTableError(
            f"there is no model at {' or '.join(paths)}; train one first"
        )
    return PipelineModel.load(version.path)


def load_serving_model(
    spark: SparkSession, path: str | None, *folders: str | None
) -> PipelineModel:
    """Load the model at ``path``, defaulting to the selected model in the first of ``folders`` that has one."""
    default_paths = (
        Warehouse(spark, folder).path(SELECTED_MODEL)
        for folder in dict.fromkeys(folders)
        if folder
    )
    return load_model(spark, path) if path else load_model(spark, *default_paths)
