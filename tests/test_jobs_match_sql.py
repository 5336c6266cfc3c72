"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from hustings.cli import JOB_MODULES, discover_jobs
from hustings.plans import raw_files
from tests.comparison import assert_matches_sql
from tests.helpers import LARGE_DATA_CONF

JOBS_WITH_SQL = [
    pytest.param(job, sql, id=name)
    for module in JOB_MODULES
    if module is not raw_files
    for name, job in discover_jobs(module).items()
    if (sql := getattr(import_module(f"{module.__name__}_sql"), name.upper(), None))
]
# Run the edge-case dataset with the query plans that large inputs would use.
SETTINGS_BY_DATASET = {"sample_data": {}, "odd_data": LARGE_DATA_CONF}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Small jobs leave most cores idle, so run them concurrently."""

    def run_job(job, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return job(session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (job, data): pool.submit(
            run_job, job, request.getfixturevalue(data), SETTINGS_BY_DATASET[data]
        )
        for job, data in ((case["job"], case["data"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SETTINGS_BY_DATASET)
@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_job_matches_sql(request, results, job, sql, data):
    result = results[job, data].result()
    assert result.num_rows > 0
    assert_matches_sql(result, sql, request.getfixturevalue(data))
