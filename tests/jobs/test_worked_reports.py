"""Tests for the movement, mentorship, login and error reports against hand-calculated results."""

import json
from datetime import date

import pytest

from sparkroster.plans.changes.merge import employees_as_of
from sparkroster.plans.changes.movements import (
    daily_headcount,
    department_transfers,
    salary_adjustments,
)
from sparkroster.plans.journals.health import group_errors
from sparkroster.plans.logins.anomalies import (
    find_multi_territory_days,
    compute_delivery_metrics,
)
from sparkroster.plans.mentoring.workload import mentor_link_violations, mentor_workload
from sparkroster.plans.quality.spelling import find_spelling_variants
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    at,
    delete,
    make_employee,
    create_dataframe,
    make_login,
    upsert,
    write_data_folder,
)


def january_date(day):
    return day and date(2026, 1, day)


@pytest.fixture(scope="module")
def company(tmp_path_factory):
    """Write a dataset with three employees, four changes on January 1 and 3, and ten mentor links."""
    links = [
        (1, 10, 1, None),
        (1, 10, 5, None),
        (1, 11, 7, 7),
        (1, 12, None, None),
        (2, 10, 1, 4),
        (2, 10, 3, 6),
        (2, 10, 9, 12),
        (3, 13, None, None),
        (4, 4, 2, 1),
        (4, None, 1, None),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("company"),
        employees=[
            make_employee(1, "Legal"),
            make_employee(2, "Legal"),
            *[make_employee(3, "Quiet")] * 2,
        ],
        employee_changes=[
            upsert(1, 0.5, 1, department="Depot", salary=66_000),
            upsert(2, 2.1, 1, department="Depot", salary=660_000),
            delete(3, 2.2, 2),
            upsert(4, 2.3, 4, department="Depot"),
        ],
        mentor_links=[
            {"link_id": link_id, "mentor_id": mentor_id, "mentee_id": mentee_id}
            | {"started_on": january_date(start_day), "ended_on": january_date(end_day)}
            for link_id, (mentor_id, mentee_id, start_day, end_day) in enumerate(links)
        ],
    )


def test_daily_headcount_covers_every_department_and_date(spark, company):
    assert_rows_equal(
        daily_headcount(spark, company),
        [
            ("Legal", january_date(1), 0, 0, 0, 1, 1),
            ("Legal", january_date(2), 0, 0, 0, 0, 1),
            ("Legal", january_date(3), 0, 0, 1, 0, 0),
            ("Depot", january_date(1), 0, 1, 0, 0, 1),
            ("Depot", january_date(2), 0, 0, 0, 0, 1),
            ("Depot", january_date(3), 1, 0, 0, 0, 2),
            *(("Quiet", january_date(day), 0, 0, 0, 0, 1) for day in (1, 2, 3)),
        ],
    )


def test_department_transfers_reports_count_and_salary_change(spark, company):
    assert_rows_equal(
        department_transfers(spark, company),
        [(january_date(1), "Legal", "Depot", 1, 6000.0)],
    )


def test_tenfold_salary_increase_is_flagged(spark, company):
    assert_rows_equal(
        salary_adjustments(spark, company).drop("changed_at"),
        [
            (1, 1, 60_000.0, 66_000.0, 0.1, False),
            (2, 1, 66_000.0, 660_000.0, 9.0, True),
        ],
    )


def test_employees_as_of_rebuilds_table_and_rejects_dates_before_snapshot(
    spark, company
):
    as_of_df = employees_as_of(spark, company, january_date(2)).select(
        "id", "department", "salary"
    )
    unchanged_rows = [(2, "Legal", 60_000.0), *[(3, "Quiet", 60_000.0)] * 2]
    assert_rows_equal(as_of_df, [(1, "Depot", 66_000.0), *unchanged_rows])
    with pytest.raises(ValueError, match="cannot go back to 2018-01-01"):
        employees_as_of(spark, company, date(2018, 1, 1))


def test_workload_merges_duplicate_pairs_and_counts_single_day_and_undated_links(
    spark, company
):
    assert_rows_equal(
        mentor_workload(spark, company),
        [
            (1, 3, 2, 2, january_date(7)),
            (2, 2, 0, 1, january_date(1)),
            (3, 1, 1, 0, None),
        ],
    )


def test_single_day_link_is_not_a_violation(spark, company):
    assert_rows_equal(
        mentor_link_violations(spark, company),
        [
            ("has_mentee", 10, 1),
            ("has_mentor", 10, 0),
            ("has_start", 10, 2),
            ("joins_two_people", 9, 1),
            ("ends_after_start", 5, 1),
        ],
    )


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    departments = ["Legal", "Legal", "legal", " Legal ", "Regal"]
    assert_rows_equal(
        find_spelling_variants(
            create_dataframe(
                spark, [make_employee(1, department) for department in departments]
            )
        ),
        [
            ("department", "legal", 1, "Legal", 2),
            ("department", " Legal ", 1, "Legal", 2),
        ],
    )


def test_delivery_metrics_count_events_by_lag(spark):
    events = [
        *[make_login(1, 7, 0)] * 2,
        make_login(2, 7, 0, login_at=None),
        make_login(3, 7, 5, received_at=at()),
        make_login(4, 7, 0, received_at=at(hours=1)),
        make_login(5, 7, 0, received_at=at(days=2)),
    ]
    metrics_df = compute_delivery_metrics(
        create_dataframe(spark, events, "login_events")
    )
    assert_rows_equal(metrics_df, [("NYC", 5, 1, 1, 1, 1, 1, 172_800.0)])


def test_reports_only_days_with_logins_from_multiple_territories(spark):
    territories = {"NYC": "Americas", "YYT": "Americas", "KTM": "Asia"}
    offices = [
        {"office_code": code, "territory": territory}
        for code, territory in territories.items()
    ]
    logins = [
        (7, 0, "NYC"),
        (7, 9, "KTM"),
        (8, 0, "NYC"),
        (8, 9, "YYT"),
        (8, 24 * 60, "KTM"),
    ]
    events = [
        make_login(event_id, employee_id, minute, office_code=code)
        for event_id, (employee_id, minute, code) in enumerate(logins)
    ]
    days_df = find_multi_territory_days(
        create_dataframe(spark, events, "login_events"),
        create_dataframe(spark, offices, "offices"),
    )
    assert_rows_equal(
        days_df, [(7, january_date(1), ["Americas", "Asia"], at(), at(minutes=9))]
    )


def test_groups_errors_that_differ_only_in_numbers(spark):
    failures = [
        ("save", "disk 1 is full"),
        ("save", "disk 22 is full"),
        ("whole_run", "disk"),
    ]
    lines = [
        {"run_id": run_id, "line_no": 1, "feed": "hr", "line_text": json.dumps(entry)}
        for run_id, (operation, error) in enumerate(failures)
        for entry in [
            {
                "timestamp": f"2026-01-01T0{run_id}:00:00",
                "operation": operation,
                "status": "failed",
            }
            | {"details": {"error": error}}
        ]
    ]
    errors_df = group_errors(create_dataframe(spark, lines * 2, "journal_lines"))
    assert_rows_equal(errors_df, [("save", "disk # is full", 2, 1, at(), at(hours=1))])
