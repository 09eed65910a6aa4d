"""Fault injection that interrupts a job at a chosen point to simulate a node failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from latewatch.sources import files


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing and committing the files of ``table``, and assert that the block raises it.

    The first ``after`` commits to that table succeed.
    """
    original_write_text = files.write_text
    commit_paths = []

    def write_or_fail(spark, path: str, text: str) -> None:
        if path.split("/")[-3] == table and path.endswith("_COMMITTED"):
            commit_paths.append(path)
            if len(commit_paths) > after:
                raise OSError("made-up stop")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="made-up stop"
    ):
        monkeypatch.setattr(files, "write_text", write_or_fail)
        yield
