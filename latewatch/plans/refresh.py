"""Weekly pipeline: ingest the delivery, rebuild the marts, and retrain the model only if the quality checks pass."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from latewatch.errors import ChecksFailed, RefreshFailed
from latewatch.ml.models import CANDIDATES, Candidate
from latewatch.ml.training import train_and_publish
from latewatch.operators.checks import Check, check_results
from latewatch.operators.frames import create_literal_df, union_all
from latewatch.plans.ingest import load_feeds
from latewatch.plans.marts import publish_marts
from latewatch.plans.models import Models
from latewatch.plans.quality import CHECKS, raise_on_failed_checks
from latewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage and its retry policy. ``run`` returns a count."""

    name: str
    run: Callable[[], int]
    retries: int
    wait_seconds: float = 0


class StageResult(NamedTuple):
    status: str
    n: int | None = None
    error: Exception | None = None


def weekly_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    retry_wait: float = 30.0,
    checks: Sequence[Check] = CHECKS,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Ingest the CSV folder, build the marts, validate them and retrain, stopping at the first failed stage.

    Returns each stage's status and count: records loaded, mart rows, failed checks and training rows. If
    ``strict``, a failed stage raises ``RefreshFailed`` so that a scheduler can detect it. If checks fail,
    the marts and ``check_results`` remain available for inspection and the saved model is unchanged.
    """
    warehouse = Warehouse(spark, target)

    def ingest() -> int:
        return union_all(
            result.rows.select() for result in load_feeds(source, warehouse).values()
        ).count()

    def transform() -> int:
        return (
            publish_marts(warehouse, warehouse)
            .named("fct_delivery_performance")
            .count()
        )

    def run_checks() -> int:
        results_df = check_results(
            checks, Models.published(spark, warehouse.location).named
        )
        raise_on_failed_checks(warehouse.table("check_results").replace(results_df))
        return 0

    def train() -> int:
        return (
            train_and_publish(
                warehouse.read("fct_delivery_performance"), warehouse, candidates
            )
            .first()
            .n_rows
        )

    stages = [
        # Source files may arrive late, so ingest waits between retries.
        Stage("ingest", ingest, retries=2, wait_seconds=retry_wait),
        Stage("transform", transform, retries=1),
        Stage("test", run_checks, retries=1),
        Stage("train", train, retries=1),
    ]
    return run_stages(spark, stages, strict)


def run_stages(spark: SparkSession, stages: Sequence[Stage], strict: bool) -> DataFrame:
    """Run the stages sequentially, skipping the remaining stages after a failure."""
    rows, failure = [], None
    for stage_no, stage in enumerate(stages, start=1):
        result = StageResult("skipped") if failure else _run_with_retries(stage)
        rows.append((stage_no, stage.name, result.status, result.n))
        if result.error:
            log.error("the %s stage failed: %s", stage.name, result.error)
            failure = (stage.name, result.error)
    report_df = create_literal_df(
        spark, rows, "stage_no int, stage string, status string, n bigint"
    )
    if failure and strict:
        raise RefreshFailed(*failure, report_df) from failure[1]
    return report_df


def _run_with_retries(stage: Stage) -> StageResult:
    """Run a stage, retrying on errors.

    Retries are safe because every stage fully overwrites its tables. Check failures would recur, so are not retried.
    """
    retries_left = stage.retries
    while True:
        try:
            return StageResult("ok", stage.run())
        except ChecksFailed as error:
            return StageResult("failed", len(error.failed), error)
        except Exception as error:
            if not retries_left:
                return StageResult("failed", error=error)
            log.warning("trying the %s stage again", stage.name, exc_info=True)
            retries_left -= 1
            time.sleep(stage.wait_seconds)
