"""Tests for every job on sample, edge-case and empty data, checked against its SQL spec if it has one."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from gatehouse.jobs import get_all_jobs
from gatehouse.sql_specs import all_specs
from tests.support import assert_matches_spec

JOBS, SPECS = get_all_jobs(), all_specs()


@pytest.fixture(scope="module")
def results(request, spark, crowded_spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the jobs for all selected tests to a thread pool, since a single job leaves most cores idle."""

    def run_job(job: str, data: str, data_dir: str):
        return JOBS[job](
            crowded_spark if data == "odd_dir" else spark, data_dir
        ).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    cases = dict.fromkeys((case["job"], case["data"]) for case in selected_params)
    pool = ThreadPoolExecutor(6)
    yield {
        (job, data): pool.submit(run_job, job, data, request.getfixturevalue(data))
        for job, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SPECS)
@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
def test_result_matches_sql(request, results, job, data):
    assert_matches_spec(results[job, data].result(), job, request.getfixturevalue(data))


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_job_returns_rows_for_edge_cases_and_no_rows_for_empty_input(
    results, job, data
):
    lists_tables = job in ("warehouse_bootstrap", "warehouse_full_run")
    assert bool(results[job, data].result().num_rows) == (
        data == "odd_dir" or lists_tables
    )


def test_every_sql_spec_has_a_documented_job():
    assert SPECS.keys() <= JOBS.keys()
    assert all(job.__doc__ for job in JOBS.values())
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", catalogue, re.MULTILINE)) == sorted(
        JOBS
    )
