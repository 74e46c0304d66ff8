"""Tests for the core analyses against hand-calculated results for six employees."""

from dataclasses import replace
from datetime import date

import pytest

from sparkroster.operators.records import (
    DERIVED_COLUMNS,
    add_derived_columns,
    drop_invalid,
    flatten_metadata,
    select_invalid,
)
from sparkroster.plans.logins.last_seen import count_by_login_hour
from sparkroster.plans.mentoring.seniors import assign_department_mentors, flag_seniors
from sparkroster.plans.pay.rankings import rank_in_department
from sparkroster.plans.quality.validation import build_quality_report
from sparkroster.plans.skills.statistics import summarize_skills
from sparkroster.plans.workforce.departments import summarize_departments
from sparkroster.plans.workforce.hiring import count_monthly_hires
from sparkroster.plans.workforce.segments import (
    select_high_performers,
    select_underperformers,
)
from sparkroster.rules import DEFAULT_RULES, Bands
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.rows import NAN, at, make_employee, create_dataframe

COLUMNS = (
    "id",
    "department",
    "age",
    "salary",
    "projects_completed",
    "satisfaction_score",
)
STAFF = [
    (1, "Legal", 24, 40_000, 26, 8.5),
    (2, "Legal", 25, 100_000, 45, 8.0),
    (3, "Legal", 59, 100_000, 5, 4.0),
    (4, "Depot", 60, 50_000, 4, 9.0),
    (5, "Depot", 39, 70_000, 21, 3.5),
    (6, None, 40, 0, 26, None),
]


@pytest.fixture(scope="module")
def staff(spark):
    return create_dataframe(
        spark, [make_employee(**dict(zip(COLUMNS, row, strict=True))) for row in STAFF]
    )


def test_validation_rejects_nan_salary(spark):
    rows = [
        make_employee(1),
        make_employee(2, name=""),
        make_employee(3, salary=NAN),
        make_employee(None, age=None),
    ]
    employees_df = create_dataframe(spark, rows)
    assert_rows_equal(drop_invalid(employees_df).select("id"), [(1,), (2,)])
    assert_rows_equal(
        select_invalid(employees_df).select("reasons"),
        [("nan_salary",), ("null_id,null_age",)],
    )
    assert_rows_equal(
        build_quality_report(employees_df), [(4, 2, 2, 0.25, 0.0, 0.25, 0.0, 1)]
    )


def test_derived_columns(staff):
    assert_rows_equal(
        add_derived_columns(staff).select(*DERIVED_COLUMNS),
        [
            ("Person 1 User", "Young", "Low", True),
            ("Person 2 User", "Adult", "High", True),
            ("Person 3 User", "Middle-aged", "High", False),
            ("Person 4 User", "Senior", "Medium", False),
            ("Person 5 User", "Adult", "Medium", False),
            ("Person 6 User", "Middle-aged", "Low", None),
        ],
    )


def test_thresholds_and_labels_are_configurable(staff):
    rules = replace(DEFAULT_RULES, age_groups=Bands((40,), ("early", "late")))
    counts_df = add_derived_columns(staff, rules).groupBy("age_group").count()
    assert_rows_equal(counts_df, [("early", 3), ("late", 3)])


def test_department_statistics_match_for_nested_and_flattened_records(staff):
    expected = [
        ("Legal", 3, 80_000.0, 100_000.0, 40_000.0, 76, 20.5 / 3),
        ("Depot", 2, 60_000.0, 70_000.0, 50_000.0, 25, 6.25),
        (None, 1, 0.0, 0.0, 0.0, 26, None),
    ]
    assert_rows_equal(summarize_departments(staff), expected)
    assert_rows_equal(summarize_departments(flatten_metadata(staff)), expected)


def test_tied_salaries_share_rank_and_highest_salary_has_percentile_zero(staff):
    ranked_df = rank_in_department(staff)
    assert_rows_equal(
        ranked_df.select(
            "id", "rank_in_dept", "salary_percentile", "salary_vs_dept_avg"
        ),
        [
            (1, 3, 1.0, -0.5),
            (2, 1, 0.0, 0.25),
            (3, 1, 0.0, 0.25),
            (4, 2, 1.0, -1 / 6),
            (5, 1, 0.0, 1 / 6),
            (6, 1, 0.0, None),
        ],
    )


def test_segment_thresholds_are_exclusive(staff):
    assert_rows_equal(select_high_performers(staff).select("id"), [(1,)])
    assert_rows_equal(select_underperformers(staff).select("id"), [(4,), (5,)])


def test_seniority_ties_are_broken_by_lowest_id(staff):
    assert_rows_equal(
        flag_seniors(staff).filter("is_senior_employee").select("id"), [(1,), (2,)]
    )


def test_top_ranked_employee_is_not_senior_without_enough_projects(spark):
    project_counts = {1: 25, 2: None, 3: None}
    employees_df = create_dataframe(
        spark,
        [
            make_employee(employee_id, projects_completed=count)
            for employee_id, count in project_counts.items()
        ],
    )
    flags_df = flag_seniors(employees_df).select("id", "is_senior_employee")
    assert_rows_equal(flags_df, [(1, False), (2, None), (3, False)])


def test_mentor_assignment_excludes_self_and_requires_same_department(staff):
    mentees_df = assign_department_mentors(staff).dropna(subset="mentor_id")
    assert_rows_equal(
        mentees_df.select("id", "mentor_id", "mentor_projects"),
        [(1, 2, 45), (3, 2, 45)],
    )


def test_skill_summary_counts_every_occurrence(spark):
    rows = [
        make_employee(1, "Legal", salary=10, skills=["Tax", "Tax", None]),
        make_employee(2, "Depot", salary=40, skills=["Tax"]),
        make_employee(3, None, salary=70, skills=["Audit"]),
        make_employee(4, skills=None),
    ]
    assert collect_rows(summarize_skills(create_dataframe(spark, rows))) == [
        ("Tax", 3, 20.0, ["Depot", "Legal"]),
        (None, 1, 10.0, ["Legal"]),
        ("Audit", 1, 70.0, []),
    ]


def test_monthly_hires_accepts_date_and_string_join_dates(spark):
    date_rows = [
        make_employee(1, join_date=date(2021, 5, 31)),
        make_employee(2, join_date=None),
    ]
    string_rows = [
        make_employee(1, join_date="2021-05-31"),
        make_employee(2, join_date="soon"),
    ]
    expected = [(None, None, 1, 60_000.0), (2021, 5, 1, 60_000.0)]
    assert (
        collect_rows(count_monthly_hires(create_dataframe(spark, date_rows)))
        == expected
    )
    assert (
        collect_rows(
            count_monthly_hires(
                create_dataframe(spark, string_rows, "employee_extract")
            )
        )
        == expected
    )


def test_login_hours_are_in_utc(spark):
    employees_df = create_dataframe(
        spark,
        [make_employee(1, last_login=at(hours=hours)) for hours in (9, 33.9, 23.5)],
    )
    assert collect_rows(count_by_login_hour(employees_df)) == [
        (9, 2, 6.0),
        (23, 1, 6.0),
    ]
