"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

# These settings only improve performance and stability; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Order keys are random, so a sort-merge join has no benefit when one side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Clean up training data checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("latewatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""

    def submit(pool: ThreadPoolExecutor, job: Callable[[], V]) -> Future[V]:
        with_job_group = inheritable_thread_target(spark)(lambda: job())
        return pool.submit(contextvars.copy_context().run, with_job_group)

    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {name: submit(pool, job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}
