"""Tests that jobs match their reference SQL and use no cross joins or Python UDFs."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from featureloom.session import session_settings
from tests.stated_jobs import REFERENCE_SQL_BY_JOB
from tests.support import LARGE_DATA_CONF, assert_matches_sql, physical_plan

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def compare_selected_jobs(request, spark, data_dir: Path) -> dict[object, Future]:
    """Run comparisons for a fixture's tests concurrently, as a single one underuses the CPU."""

    def compare(job) -> None:
        result = job(spark, str(data_dir))
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas", physical_plan(result)
        )
        assert_matches_sql(result, REFERENCE_SQL_BY_JOB[job], data_dir)

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {job: pool.submit(compare, job) for job in jobs}


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, data_root):
    return compare_selected_jobs(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_dir):
    with session_settings(spark, LARGE_DATA_CONF):
        return compare_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_comparisons(request, spark, empty_dir):
    return compare_selected_jobs(request, spark, empty_dir)


@parametrize_jobs
def test_matches_sql_on_sample_data(sample_comparisons, job):
    sample_comparisons[job].result()


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_hot_key_splitting(awkward_comparisons, job):
    awkward_comparisons[job].result()


@parametrize_jobs
def test_matches_sql_on_empty_data(empty_comparisons, job):
    empty_comparisons[job].result()
