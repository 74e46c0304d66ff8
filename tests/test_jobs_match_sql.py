"""Compare every job that has reference SQL against that query's result in DuckDB."""

from functools import partial

import pytest

from sparkroster.catalog import get_all_jobs, get_reference_sql
from sparkroster.operators import skew
from sparkroster.sources.outputs import run_concurrently
from tests.support.compare import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(
    job, spark, shuffling_spark, sample_dir, awkward_dir, empty_dir
):
    def check_job(session, data_dir):
        assert_matches_sql(job(session, data_dir), get_reference_sql(job), data_dir)

    sessions = {sample_dir: spark, awkward_dir: shuffling_spark, empty_dir: spark}
    run_concurrently(
        spark,
        {path: partial(check_job, session, path) for path, session in sessions.items()},
    )


@pytest.mark.parametrize(
    "name",
    [
        "department_salary_quartiles",
        "employee_history",
        "journal_quality_drift",
        "logins_by_department_as_of",
        "salary_adjustments",
        "successive_hires",
    ],
)
def test_job_matches_reference_sql_when_skewed_groups_are_split(
    name, spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "HARMLESS_ROWS", 0)
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, awkward_dir), get_reference_sql(job), awkward_dir)
