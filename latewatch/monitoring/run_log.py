"""Append-only run log with one row per model for every training or selection run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.sources.schemas import MODEL_RUNS
from latewatch.sources.warehouse import Warehouse

RUN_LOG_TABLE = "model_runs"


def new_run_id() -> str:
    return uuid.uuid4().hex


def log_run(warehouse: Warehouse, job: str, results: DataFrame) -> None:
    """Append ``results`` to the run log, generating a run ID if they have none. Missing columns are set to null."""
    column_exprs = {
        "run_id": F.lit(new_run_id()),
        "logged_at": F.current_timestamp(),
        "job": F.lit(job),
    }
    column_exprs |= {name: results[name] for name in results.columns}
    output_cols = (
        column_exprs.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in MODEL_RUNS
    )
    warehouse.table(RUN_LOG_TABLE).append(results.select(*output_cols))
