"""Tests that jobs match their reference SQL and run from the CLI."""

from __future__ import annotations

import pytest

from latewatch import cli
from latewatch.llm import jobs
from tests.comparing import assert_matches_reference


@pytest.mark.parametrize("job", [jobs.near_duplicate_groups, jobs.benchmark_overlap])
def test_job_matches_reference_sql(spark, small_data, job):
    assert_matches_reference(job(spark, small_data), small_data, job.__name__)


def test_cli_writes_training_sequences(spark, small_data, tmp_path):
    args = [
        "training_sequences",
        small_data,
        "--output",
        f"{tmp_path}/sequences",
        "--show",
        "0",
    ]
    assert cli.main(args, cli.build_parser(jobs.JOBS)) == 0
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sequences and all(
        len(row.ids) == 4 * row.n_tokens <= 4 * 4096 for row in sequences
    )
