"""Test jobs against hand-computed results that are independent of the jobs' SQL statements."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from gatehouse.jobs import get_all_jobs
from gatehouse.plans.dimensions import person_staging_hash
from tests.records import monthly_landing_rows, person
from tests.support import rows_of, write_tables
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the jobs for all selected tests in a thread pool, since a single job leaves most cores idle."""
    jobs = get_all_jobs()

    def run_example(name: str, data_dir: str) -> tuple[str, list[tuple]]:
        result_df = jobs[name](spark, data_dir)
        example = EXAMPLES[name]
        return ", ".join(map(" ".join, result_df.dtypes)), rows_of(
            result_df.where(example.where).drop(*example.hidden)
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name].tables)
        for name in names
    }
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, data_dir)
        for name, data_dir in data_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_schema_and_rows_match_example(outcomes, name):
    schema, rows = outcomes[name].result()
    assert schema == EXAMPLES[name].columns
    assert sorted(rows, key=repr) == sorted(EXAMPLES[name].rows, key=repr)


def test_staging_hash_depends_only_on_attributes(spark, tmp_path):
    names = ["Ann", "Ann", "ann", "Ann ", "", None, "-"]
    data_dir = write_tables(
        tmp_path,
        person_landing=monthly_landing_rows(
            *([person(f"p{name}", name=name)] for name in names)
        ),
    )
    hashes = [
        value
        for _, value in rows_of(
            person_staging_hash(spark, data_dir), "row_id", "hash_key"
        )
    ]
    assert [hashes.index(value) for value in hashes] == [0, 0, 2, 3, 4, 5, 6]
