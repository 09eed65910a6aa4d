"""Versioned tables with atomic commits, so that readers never see a partial write.

Overwriting a folder in place leaves nothing readable if the job fails midway. Instead, every write goes to a
new numbered folder of plain Parquet or CSV files, and becomes visible only once its commit marker exists::

    fct_order_items/000001-full/          superseded by the next version
    fct_order_items/000002-full/          the current version
    fct_order_items/000003-full/          an interrupted write: no marker, ignored
    load_log/000001-part-batch0/          appended parts, read together
    load_log/000002-part-batch1/

This module never deletes data; ``Table.superseded`` lists what a retention policy may expire. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from latewatch.errors import CheckpointMismatchError, MissingTableError
from latewatch.functions.text import quote_name
from latewatch.sources import files

# RFC 4180 with a header. Null is an empty field, an empty string is "", and whitespace is preserved, so that
# values round-trip exactly.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}

# Compressed or multiline CSV files are not splittable, so keep each file small enough for a single task.
_CSV_RECORDS_PER_FILE = 2_000_000
_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>full|part)(?:-batch(?P<batch>\d+))?"
)


def build_parquet_union_sql(folders: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT * FROM parquet.{quote_name(folder)}" for folder in folders
    )


@dataclass(frozen=True, order=True)
class Version:
    """A single write: either a full snapshot or an appended part, optionally from a streaming micro-batch."""

    number: int
    path: str
    is_full: bool
    batch: int | None


class Table:
    """A Parquet table with atomic overwrites and appends.

    A write with a streaming ``batch`` ID is skipped if that batch is already committed, which makes
    replays after a restart idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self) -> DataFrame:
        return self.scan(self.folders())

    def scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*folders)

    def as_sql(self) -> str:
        """Return a SQL query over the table's current Parquet files that is equivalent to ``read``."""
        return build_parquet_union_sql(self.folders())

    def replace(
        self, df: DataFrame, batch: int | None = None, note: str = ""
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a scan of the stored data."""
        self._write(df, "full", batch, note)
        return self.read()

    def append(self, df: DataFrame, batch: int | None = None, note: str = "") -> None:
        self._write(df, "part", batch, note)

    def rewrite(self, df: DataFrame) -> None:
        """Write ``df``, the table's current rows, as one full version, carrying over the latest batch ID and note."""
        self.commit(self._writer(df).save, "full", self.latest().batch, self.note())

    def commit(
        self,
        write_fn: Callable[[str], object],
        kind: str = "full",
        batch: int | None = None,
        note: str = "",
    ) -> str:
        """Call ``write_fn`` on a new version folder, then write the commit marker and return the folder's path."""
        folder = f"{self.path}/{self.next_number():06d}-{kind}" + (
            "" if batch is None else f"-batch{batch}"
        )
        write_fn(folder)
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", note)
        return folder

    def note(self) -> str:
        """Return the metadata stored with the latest commit, or an empty string if there is none."""
        latest = self.latest()
        return (
            files.read_text(self.spark, f"{latest.path}/{_COMMIT_MARKER}")
            if latest
            else ""
        )

    def latest(self) -> Version | None:
        return next(self._committed(), None)

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the table: the latest full version and any later parts."""
        current = []
        for version in self._committed():
            current.append(version)
            if version.is_full:
                break
        return current[::-1]

    def folders(self) -> list[str]:
        """Return the folders to read. A table that is only ever overwritten has exactly one."""
        folders = [version.path for version in self.versions()]
        if not folders:
            raise MissingTableError(f"nothing has been published at {self.path}")
        return folders

    def superseded(self) -> list[str]:
        """Return the folders that no new reader will open: replaced versions and abandoned writes."""
        current = self.versions()
        return [
            v.path
            for v in self._listed()
            if current and v < current[-1] and v not in current
        ]

    def next_number(self) -> int:
        return 1 + max((version.number for version in self._listed()), default=0)

    def _holds(self, batch: int) -> bool:
        """Return whether ``batch`` is already committed. A stream only ever replays its last batch."""
        latest = self.latest()
        if latest is None or latest.batch is None:
            return False
        if latest.batch > batch:
            raise CheckpointMismatchError(
                f"{self.path} is ahead of its stream, whose saved progress must be lost"
            )
        return latest.batch == batch

    def _listed(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.path),
            ),
        )
        return sorted(
            Version(
                int(match["number"]),
                f"{self.path}/{match[0]}",
                match["kind"] == "full",
                int(match["batch"]) if match["batch"] else None,
            )
            for match in matches
        )

    def _committed(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        newest_first = reversed(self._listed())
        return (
            version
            for version in newest_first
            if files.exists(self.spark, f"{version.path}/{_COMMIT_MARKER}")
        )

    def _write(
        self, df: DataFrame, kind: str, batch: int | None, note: str = ""
    ) -> None:
        self.schema = df.schema
        if batch is None or not self._holds(batch):
            self.commit(self._writer(df).save, kind, batch, note)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


class CsvTable(Table):
    """A table stored as CSV files with a header, for consumers that cannot read Parquet.

    Reading fails on a malformed record, or on a header that does not match ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compression: str = "gzip",
    ):
        super().__init__(spark, path, schema)
        self.compression = compression

    def scan(self, folders: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .options(enforceSchema="false", **CSV_READ_OPTIONS)
            .csv(folders)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(
            compression=self.compression,
            maxRecordsPerFile=_CSV_RECORDS_PER_FILE,
            **CSV_WRITE_OPTIONS,
        )
