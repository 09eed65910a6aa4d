"""Tests that every job with a SQL definition matches it exactly on typical, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from latewatch import definitions
from latewatch.cli import JOBS, Job
from tests.comparing import assert_matches_reference

DEFINED_JOBS = [job for job in JOBS if job.__name__ in definitions.names()]
# Maps each case to the names of its Spark session fixture and data fixture.
CASES = {
    "usual": ("spark", "medium_data"),
    "awkward": ("strained", "awkward_data"),
    "empty": ("spark", "empty_data"),
}


def compare(job: Job, spark: SparkSession, folder: str) -> None:
    assert_matches_reference(job(spark, folder), folder, job.__name__)


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[Job, str], Future]]:
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (params["job"], params["case"]): pool.submit(
                compare,
                params["job"],
                *map(request.getfixturevalue, CASES[params["case"]]),
            )
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("job", DEFINED_JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql_definition(comparisons, job, case):
    comparisons[job, case].result()
