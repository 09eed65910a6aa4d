"""Size estimates and thresholds for deciding whether data fits in a single task.

Handling hot keys and very large groups takes extra passes, which are wasted on inputs that fit in one
task. The threshold is the session's ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
Sizes come from Spark's plan statistics, so checking them does not trigger a job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from latewatch.sources.scratch import materialize

TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Rough estimates of the size of a shuffled row and the ratio of shuffle size to Parquet size.
_ROW_BYTES = 64
_COMPRESSION_RATIO = 2


def get_target_partition_bytes(spark: SparkSession) -> int:
    return _get_conf_bytes(spark, TASK_SIZE_SETTING)


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task, about one million by default."""
    return max(1, get_target_partition_bytes(spark) // _ROW_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total size of the files that ``frame`` reads. Inputs of unknown size are treated as very large."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(frame: DataFrame) -> bool:
    """Return whether the entire input of ``frame`` fits in a single task."""
    return estimate_input_bytes(
        frame
    ) * _COMPRESSION_RATIO <= get_target_partition_bytes(frame.sparkSession)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast ``frame`` in a join."""
    size = int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size <= _get_conf_bytes(
        frame.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` unless its inputs are small enough that recomputing it is cheaper."""
    return frame if is_small(frame) else materialize(frame)


def materialize_for_broadcast(frame: DataFrame) -> DataFrame:
    """Materialize a join input whose size Spark likely overestimates, so it is broadcast if its actual size fits."""
    return frame if fits_broadcast(frame) else materialize(frame)


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
