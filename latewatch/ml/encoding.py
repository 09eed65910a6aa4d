"""Encode features as model inputs: standardize numeric features and one-hot encode categorical ones.

The encoding is fitted on training rows only. Unseen categories set no indicator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.errors import TrainingError
from latewatch.functions.text import to_sql_literals
from latewatch.ml.features import (
    CATEGORICAL,
    FEATURES,
    NUMERIC,
    is_complete,
    read_labelled_export,
)
from latewatch.operators.running import with_row_number
from latewatch.sources.warehouse import Warehouse

INPUTS = "_inputs"
# The model is sent to every task, so its size must be bounded. A higher cardinality suggests an id column.
MAX_MODEL_INPUTS = 500_000

_INDICES = [f"_index_{name}" for name in CATEGORICAL]


def input_statistics(df: DataFrame) -> DataFrame:
    """Compute one row per model input in a single pass: feature, level, n_rows and, if numeric, centre and scale."""
    stack_args = [f"'{name}', NULL, double({name})" for name in NUMERIC]
    stack_args += [f"'{name}', {name}, NULL" for name in CATEGORICAL]
    unpivoted = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, level, number)"
    )
    return unpivoted.groupBy("feature", "level").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("if(min(number) = max(number), min(number), avg(number)) AS centre"),
        F.expr("if(min(number) = max(number), 1, stddev_pop(number)) AS scale"),
    )


@dataclass(frozen=True)
class Encoding:
    """A feature encoding that builds Spark ML pipeline stages, so it is saved and loaded with the model."""

    # The centre and scale of each numeric feature, and the sorted levels of each categorical feature.
    scaling: dict[str, tuple[float, float]]
    levels: dict[str, list[str]]

    @classmethod
    def learn(cls, df: DataFrame, max_inputs: int = MAX_MODEL_INPUTS) -> Encoding:
        stats = input_statistics(df).take(max_inputs + 1)
        if len(stats) > max_inputs:
            raise TrainingError(
                f"the features make more than {max_inputs:,} inputs; raise max_inputs if they should"
            )
        return cls(
            {
                row.feature: (row.centre, row.scale)
                for row in stats
                if row.feature in NUMERIC
            },
            {
                name: sorted(row.level for row in stats if row.feature == name)
                for name in CATEGORICAL
            },
        )

    def indicator_stages(self) -> list[Estimator | Transformer]:
        """Build the encoding stages for a linear model. Unseen values get the last index, which is dropped."""
        scaling = [(name, *self.scaling[name]) for name in NUMERIC]
        z_scores = [
            f"(double({name}) - {centre!r}D) / {scale!r}D AS _z_{name}"
            for name, centre, scale in scaling
        ]
        # Spark ML rejects empty attribute names, so prefix each value with its feature name.
        terms = [f"concat('{name}=', {name}) AS _term_{name}" for name in CATEGORICAL]
        indicators = [f"_is_{name}" for name in CATEGORICAL]
        return [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(z_scores + terms)} FROM __THIS__"
            ),
            _indexer([f"_term_{name}" for name in CATEGORICAL]),
            OneHotEncoder(inputCols=_INDICES, outputCols=indicators, dropLast=True),
            _assembler([f"_z_{name}" for name in NUMERIC] + indicators),
        ]

    @staticmethod
    def category_stages() -> list[Estimator | Transformer]:
        """Build the encoding stages for tree models, which need no scaling and split on sets of categories."""
        return [_indexer(list(CATEGORICAL)), _assembler([*NUMERIC, *_INDICES])]


def _indexer(columns: list[str]) -> StringIndexer:
    return StringIndexer(
        inputCols=columns,
        outputCols=_INDICES,
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )


def _assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol=INPUTS, handleInvalid="keep")


def feature_encoder_fit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit the encoding on the exported training rows and save it as the ``feature_encoding`` table.

    Positions are zero-based: numeric features first, then the sorted levels of each categorical feature.
    """
    stats = input_statistics(read_labelled_export(spark, source))
    indexed = stats.selectExpr(
        "*",
        f"array_position(array({to_sql_literals(FEATURES)}), feature) AS feature_no",
    )
    encoding = with_row_number(indexed, [], ["feature_no", "level"]).selectExpr(
        "int(position - 1) AS position", "feature", "level", "n_rows", "centre", "scale"
    )
    return Warehouse(spark, target).table("feature_encoding").replace(encoding)


def encode(df: DataFrame, encoding: DataFrame) -> DataFrame:
    """Replace features with z-scores and one-hot positions, dropping rows with missing features.

    ``encoding`` is a table saved by ``feature_encoder_fit``. Levels are looked up with a join, so any cardinality
    is supported; Spark knows the table's size and broadcasts it when it is small enough.
    """
    # One row per numeric feature, or none if the training set was empty, in which case no rows can be encoded.
    fitted_scaling = {
        row.feature: (row.centre, row.scale)
        for row in encoding.filter("level IS NULL").collect()
    }
    scaling = {name: fitted_scaling.get(name, (0.0, 1.0)) for name in NUMERIC}
    encoded = df.filter(is_complete() & bool(fitted_scaling)).withColumns(
        {
            f"z_{name}": (F.col(name) - centre) / scale
            for name, (centre, scale) in scaling.items()
        }
    )
    for name in CATEGORICAL:
        levels = encoding.filter(f"feature = '{name}'").selectExpr(
            f"level AS {name}", f"position AS at_{name}"
        )
        encoded = encoded.join(levels, name, "left")
    return encoded.drop(*FEATURES)


def feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Encode both training and current rows, using statistics fitted on the training rows only."""
    df = (
        Warehouse(spark, source).read("feature_exports").selectExpr("row_id", *FEATURES)
    )
    return encode(df, feature_encoder_fit(spark, source))
