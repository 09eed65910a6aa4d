"""File system helpers built on the Hadoop FileSystem API, so that they work with any cluster storage."""

from __future__ import annotations

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which resolves to the same location in every session."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether the glob ``pattern`` matches at least one path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in ``folder`` that match the glob ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_file_fingerprints(df: DataFrame) -> dict[str, str]:
    """Return the input file paths of ``df``, keyed by a hash of each file's path, size and modification time."""
    spark, paths_by_fingerprint = df.sparkSession, {}
    for path in map(unquote, df.inputFiles()):
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        status = file_system.getFileStatus(hadoop_path)
        paths_by_fingerprint[
            _digest(f"{path} {status.getLen()} {status.getModificationTime()}")
        ] = path
    return paths_by_fingerprint


def fingerprint(*dfs: DataFrame) -> str:
    """Return a short hash that changes whenever an input file of ``dfs`` is added, removed or modified."""
    return _digest(
        " ".join(
            sorted(
                file_fingerprint
                for df in dfs
                for file_fingerprint in get_file_fingerprints(df)
            )
        )
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, because Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the direct children of ``folder``, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A folder created on initialization and deleted on application exit, or earlier by ``remove``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._hadoop_path):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
