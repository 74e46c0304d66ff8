"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from sparkroster.operators.records import add_derived_columns
from sparkroster.plans.journals.entries import build_typed_journal
from sparkroster.plans.mentoring.seniors import flag_seniors, mentor_assignment
from sparkroster.plans.pay.rankings import (
    approx_department_standing,
    department_rankings,
)
from sparkroster.plans.workforce.departments import summarize_departments
from sparkroster.plans.workforce.directory import office_enrichment
from sparkroster.plans.workforce.segments import (
    select_high_performers,
    select_underperformers,
)
from sparkroster.sources.tables import read_clean_employees, read_table
from tests.support.plans import get_initial_plan


@pytest.fixture
def records(spark, sample_dir):
    return add_derived_columns(read_clean_employees(spark, sample_dir))


def count_plan_nodes(df, node_name):
    return len(re.findall(rf"\b{node_name} ", get_initial_plan(df)))


def get_scan_detail(df, field):
    return re.search(rf"{field}: (.*)", get_initial_plan(df, "formatted"))[1]


def test_all_ranking_columns_share_one_shuffle_and_one_sort(spark, sample_dir):
    rankings_df = department_rankings(spark, sample_dir)
    assert (
        count_plan_nodes(rankings_df, "Exchange"),
        count_plan_nodes(rankings_df, "Sort"),
    ) == (1, 1)


def test_flag_seniors_avoids_shuffle_and_window(records):
    flagged_df = flag_seniors(records)
    assert (
        count_plan_nodes(flagged_df, "Exchange"),
        count_plan_nodes(flagged_df, "Window"),
    ) == (0, 0)


@pytest.mark.parametrize(
    "job", [mentor_assignment, office_enrichment, approx_department_standing]
)
def test_small_lookups_avoid_shuffle(spark, sample_dir, job):
    assert count_plan_nodes(job(spark, sample_dir), "Exchange") == 0


def test_segment_filters_are_pushed_down(records):
    high_performer_filters = get_scan_detail(
        select_high_performers(records), "PushedFilters"
    )
    assert "GreaterThan(projects_completed,25)" in high_performer_filters
    assert "IsNotNull(salary)" in high_performer_filters
    underperformer_filters = get_scan_detail(
        select_underperformers(records), "PushedFilters"
    )
    assert (
        "Or(LessThan(projects_completed,5),LessThan(satisfaction_score,4.0))"
        in underperformer_filters
    )


def test_unused_columns_and_nested_fields_are_pruned(spark, sample_dir, records):
    assert "skills" not in get_scan_detail(summarize_departments(records), "ReadSchema")
    enriched_df = office_enrichment(spark, sample_dir)
    assert "address:struct<city:string>" in get_scan_detail(enriched_df, "ReadSchema")


def test_journal_line_is_parsed_once_when_filtered(spark, sample_dir):
    journal_df = build_typed_journal(read_table(spark, sample_dir, "journal_lines"))
    plan = get_initial_plan(journal_df.filter("status = 'failed'"))
    assert re.findall("parseJson|get_json_object|from_json|json_tuple", plan) == [
        "parseJson"
    ]
