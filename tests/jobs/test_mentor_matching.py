"""Tests that every pair from balanced mentor matching satisfies the matching constraints."""

from collections import Counter
from random import Random

import pytest

from sparkroster.plans.mentoring.balanced import balanced_mentor_matching, match_mentors
from tests.support.compare import assert_rows_equal
from tests.support.rows import at, make_employee, create_dataframe

MENTOR = {"projects_completed": 40, "satisfaction_score": 9.0}
MENTEE = {"projects_completed": 1}
MATCH_COLUMNS = ("department", "location")


def get_shared_attributes(mentee, mentor):
    """Return the pair's shared skills and whether their department and location match."""
    mentee_meta = mentee["metadata"]
    mentor_meta = mentor["metadata"]
    skills = set(mentee["skills"] or []) & set(mentor["skills"] or []) - {None}
    return sorted(skills), *(
        bool(mentee_meta[key]) and mentee_meta[key] == mentor_meta[key]
        for key in MATCH_COLUMNS
    )


@pytest.mark.parametrize("capacity", [1, 6])
def test_respects_capacity_and_misses_no_available_match(spark, capacity):
    rng = Random(capacity)

    def make_random_employee(id, role):
        department = rng.choice(["Legal"] * 5 + ["Depot", "Sales", f"Team {id}", None])
        skills = rng.choices([*"abcdefgh", None], k=rng.randint(0, 4)) or None
        return make_employee(
            id, department, rng.choice([*"XYZ", None]), skills=skills, **role
        )

    mentors = {id: make_random_employee(id, MENTOR) for id in range(40)}
    mentees = {id: make_random_employee(id, MENTEE) for id in range(100, 300)}
    employees_df = create_dataframe(
        spark, [*mentors.values(), *mentees.values(), make_employee(999)] * 2
    )
    matches = match_mentors(employees_df, capacity).collect()

    assert sorted(match.mentee_id for match in matches) == list(mentees)
    mentor_loads = Counter(match.mentor_id for match in matches)
    available_mentors = [
        mentor for id, mentor in mentors.items() if mentor_loads[id] < capacity
    ]
    for match in matches:
        mentee = mentees[match.mentee_id]
        if not match.shared_skills:
            assert not any(
                get_shared_attributes(mentee, mentor)[0] for mentor in available_mentors
            )
        if match.mentor_id is None:
            assert not any(
                any(get_shared_attributes(mentee, mentor)[1:])
                for mentor in available_mentors
            )
        else:
            shared = get_shared_attributes(mentee, mentors[match.mentor_id])
            assert any(shared)
            assert (
                match.shared_skills,
                match.same_department,
                match.same_location,
            ) == shared
            assert match.mentor_load == mentor_loads[match.mentor_id] <= capacity


def test_prefers_most_similar_mentor_and_uses_latest_record(spark):
    rows = [
        make_employee(1, "Legal", "NYC", skills=["Audit"], **MENTOR),
        make_employee(2, "Legal", "KTM", skills=["Tax"], **MENTOR),
        make_employee(3, "Legal", "NYC", skills=["Tax"], **MENTOR),
        make_employee(4, "Legal", "NYC", skills=["Tax"], **MENTEE),
        make_employee(5, "Depot", "YYT", skills=["Audit"], **MENTEE),
        make_employee(6, "Depot", "YYT", skills=["Art"], **MENTEE),
        make_employee(7, **MENTEE),
        make_employee(7, last_login=at()),
    ]
    matches_df = match_mentors(create_dataframe(spark, rows)).select(
        "mentee_id", "mentor_id"
    )
    assert_rows_equal(matches_df, [(4, 3), (5, 1), (6, None)])


def test_matches_all_mentees_by_skill_in_large_department(spark):
    rows = [
        make_employee(id, skills=[f"Skill {id // 2}"], **(MENTOR if id % 2 else MENTEE))
        for id in range(26_000)
    ]
    matches_df = match_mentors(create_dataframe(spark, rows), capacity=1).select(
        "mentee_id", "mentor_id"
    )
    assert_rows_equal(matches_df, [(id, id + 1) for id in range(0, 26_000, 2)])


def test_matches_on_any_shared_skill_across_departments_and_locations(spark):
    rows = []
    for id in range(100):
        skills = [f"Skill {id}.{n}" for n in range(5)]
        rows.append(make_employee(id, "Depot", "YYT", skills=skills, **MENTEE))
        rows.append(
            make_employee(
                100 + id, "Legal", "NYC", skills=["Law", skills[id % 5]], **MENTOR
            )
        )
    matches_df = match_mentors(create_dataframe(spark, rows)).select(
        "mentee_id", "mentor_id"
    )
    assert_rows_equal(matches_df, [(id, 100 + id) for id in range(100)])


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert_rows_equal(balanced_mentor_matching(spark, empty_dir), [])
