"""Check that every job with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beckon.cli import find_jobs
from beckon.definitions import has_sql_definition, sql_definition
from tests.support import assert_matches_sql

JOBS = {name: job for name, job in find_jobs().items() if has_sql_definition(name)}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected cases. Jobs on tiny tables are mostly idle, so they run concurrently."""

    def compare(name, data_dir):
        assert_matches_sql(JOBS[name](spark, data_dir), sql_definition(name), data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (c["name"], c["tables"]): pool.submit(
            compare, c["name"], data_dirs[c["tables"]]
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
