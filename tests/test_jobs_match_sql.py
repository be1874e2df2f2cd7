"""Tests that each job with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from loanlab.jobs import get_all_jobs
from tests.support import assert_matches_sql, large_table_routes, get_job_sql

JOBS_WITH_SQL = {name: job for name, job in get_all_jobs().items() if get_job_sql(job)}

# Scenario name -> (input directory fixture, whether to force large-table code paths).
SCENARIOS = {
    "lender": ("data_dir", False),
    "awkward": ("awkward_dir", False),
    "large_routes": ("awkward_dir", True),
    "empty": ("empty_dir", False),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected jobs' SQL comparisons in one scenario, keyed by job name.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    fixture_name, force_large_paths = SCENARIOS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def check_job(name: str) -> None:
        assert_matches_sql(
            JOBS_WITH_SQL[name](spark, input_dir),
            get_job_sql(JOBS_WITH_SQL[name]),
            input_dir,
        )

    with (
        large_table_routes(spark) if force_large_paths else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check_job, name)
            for name in JOBS_WITH_SQL
            if name in selected_jobs
        }


def test_discovers_all_reference_queries():
    assert len(JOBS_WITH_SQL) == 52


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
