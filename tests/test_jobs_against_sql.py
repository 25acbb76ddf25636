"""Check that jobs match their reference SQL regardless of the operators' execution strategy."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundspark.jobs import JOBS, get_reference_sql
from fundspark.plans import performance
from tests.odd_tables import write_short_histories
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_rows,
    settings,
    sql_result,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
PERFORMANCE_JOBS = [
    name for name in JOBS_WITH_SQL if JOBS[name].__module__ == performance.__name__
]


def run_selected_jobs(request, spark, data_dir):
    """Run a test class's selected jobs concurrently; on small data each uses about one core."""

    def run_job(name):
        result = JOBS[name](spark, data_dir)
        return result.columns, collect_rows(result)

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def assert_job_matches_sql(name, futures, data_dir):
    columns, rows = futures[name].result()
    expected_columns, expected_rows = sql_result(JOBS[name], data_dir)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.fixture(scope="class")
def sample_runs(request, spark, small_dir):
    return run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="class")
def odd_runs(request, spark, odd_dir):
    with settings(spark, LARGE_SCALE_CONF):
        return run_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="class")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.fixture(scope="class")
def short_dir(tmp_path_factory):
    return write_short_histories(tmp_path_factory.mktemp("short"))


@pytest.fixture(scope="class")
def short_runs(request, spark, short_dir):
    return run_selected_jobs(request, spark, short_dir)


class TestSampleData:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_result(self, name, sample_runs, small_dir):
        assert_job_matches_sql(name, sample_runs, small_dir)


class TestOddDataOnTheLargeScaleRoute:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_result(self, name, odd_runs, odd_dir):
        assert_job_matches_sql(name, odd_runs, odd_dir)


class TestShortHistories:
    @pytest.mark.parametrize("name", [*PERFORMANCE_JOBS, "return_correlation"])
    def test_result(self, name, short_runs, short_dir):
        assert_job_matches_sql(name, short_runs, short_dir)


class TestEmptyTables:
    @pytest.mark.parametrize("name", JOBS)
    def test_result(self, name, empty_runs, empty_dir):
        if name in JOBS_WITH_SQL:
            assert_job_matches_sql(name, empty_runs, empty_dir)
        else:
            assert empty_runs[name].result()[1] == []
