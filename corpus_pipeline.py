"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the input columns, and every stage accepts an empty table. See the operator
modules for how nulls, very long texts and duplicate rows are handled.

The stages share long-lived executors, whose buffers stay as large as the largest Arrow batch. Stages that run
Python therefore cap the Arrow batch size at ``BATCH_BYTES``, unless the session already sets a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm import (
    decontamination,
    jaccard_join,
    jobs,
    quality_rules,
    secret_scan,
)
from latewatch.sources.scratch import scratch_scope
from latewatch.sources.warehouse import Warehouse

BATCH_BYTES = 8 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts."""
    _set_default_batch_size(spark)
    return quality_rules.drop_low_quality(
        docs, jobs.read_quality_labels(Warehouse(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per group. Rows without words or an id are kept."""
    _set_default_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, Warehouse(spark, sf_dir).read("benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` if present. No rows are dropped, and null texts stay null."""
    _set_default_batch_size(spark)
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null or empty text yields only its end token."""
    _set_default_batch_size(spark)
    return jobs.plan_packing(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to a table named after the stage."""
    target_warehouse = Warehouse(spark, target)
    docs = Warehouse(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = target_warehouse.table(name).replace(stage(spark, docs, sf_dir))
    return docs


def _set_default_batch_size(spark: SparkSession) -> None:
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)
