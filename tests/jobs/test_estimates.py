"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from sparkroster.functions.employee import location
from sparkroster.plans.logins.traffic import approx_active_employees
from sparkroster.plans.pay.bands import LOCATION_PERCENTS, approx_salary_percentiles
from sparkroster.plans.pay.rankings import (
    approx_department_standing,
    department_rankings,
)
from sparkroster.sources.tables import read_clean_employees, read_table
from tests.support.compare import collect_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_salary_percentiles_per_location(spark, data_dir):
    employees_df = read_clean_employees(spark, data_dir)
    salaries = {}
    for loc, salary in collect_rows(employees_df.select(location(), "salary")):
        salaries.setdefault(loc, []).append(salary)
    estimates = collect_rows(approx_salary_percentiles(spark, data_dir))
    assert len(estimates) == len(salaries) * len(LOCATION_PERCENTS)
    for loc, percentile, row_count, estimate in estimates:
        assert row_count == len(salaries[loc])
        ranks = np.flatnonzero(np.sort(salaries[loc]) == estimate) + 1
        assert np.abs(ranks - row_count * percentile / 100).min() <= row_count / 500 + 1


def test_percentile_rank_within_department(spark, data_dir):
    def collect_ordered(df, column):
        return np.ravel(
            collect_rows(df.orderBy("department", "salary", "id").select(column))
        )

    estimated = collect_ordered(
        approx_department_standing(spark, data_dir), "percentile_estimate"
    )
    exact = collect_ordered(department_rankings(spark, data_dir), "salary_percentile")
    np.testing.assert_allclose(estimated, exact, atol=0.01)


def test_daily_and_weekly_active_employees(spark, data_dir):
    events_df = (
        read_table(spark, data_dir, "login_events")
        .select("login_at", "employee_id")
        .dropna()
    )
    ids_by_day = {}
    for login_at, employee_id in collect_rows(events_df):
        ids_by_day.setdefault(login_at.date(), set()).add(employee_id)
    estimates = collect_rows(approx_active_employees(spark, data_dir))
    assert sorted(day for day, *_ in estimates) == sorted(ids_by_day)
    for day, daily_estimate, weekly_estimate in estimates:
        weekly_ids = set().union(
            *(
                ids
                for login_day, ids in ids_by_day.items()
                if 0 <= (day - login_day).days < 7
            )
        )
        assert daily_estimate == pytest.approx(len(ids_by_day[day]), rel=0.03)
        assert weekly_estimate == pytest.approx(len(weekly_ids), rel=0.03)
