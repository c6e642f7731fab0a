"""Compare each job with its equivalent SQL on the sample, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carrel.jobs import JOBS, load_equivalent_sql
from carrel.session import temporary_settings
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark):
    """Return a future for each selected job's SQL comparison on one dataset.

    Small jobs spend most of their time waiting, so the comparisons run concurrently.
    """
    source = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    jobs = [case["job"] for case in cases if case["comparisons"] == request.param]

    def compare_with_sql(job):
        assert_matches_sql(job(spark, source), source, load_equivalent_sql(job))

    settings = LARGE_DATA_SETTINGS if request.param == "messy" else {}
    with temporary_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(compare_with_sql, job) for job in reversed(jobs)}


@pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if load_equivalent_sql(job)]
)
def test_job_matches_equivalent_sql(comparisons, job):
    comparisons[job].result()
