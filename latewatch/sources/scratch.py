"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from latewatch.errors import SettingError
from latewatch.session import is_local
from latewatch.sources.files import TemporaryFolder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; also makes sure that ``checkpoint()`` can be used.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    context = spark.sparkContext
    with _lock:
        active_dir = context.getCheckpointDir()
        checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or active_dir
        if not checkpoint_dir:
            if not is_local(spark):
                raise SettingError(
                    f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = _create_temp_folder(
                spark, f"file://{tempfile.gettempdir()}"
            ).path
        if active_dir is None:
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the checkpoint directory. It is deleted when the application or scope exits."""
    folder = _create_temp_folder(spark, ensure_checkpoint_dir(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block or decorated function."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, in ``spark`` if given or else in its own session.

    Use this for data needed in multiple passes. Unlike a cache, the files survive executor loss, allow
    column pruning in each pass, and give the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to truncate its lineage, preserving its partitions and row order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _create_temp_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{parent}/latewatch-{uuid.uuid4().hex}")
