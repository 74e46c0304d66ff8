"""Tests that multi-pass jobs return the same results after stage retries."""

from functools import partial

from sparkroster.catalog import get_all_jobs
from tests.support.losses import assert_same_rows_under_shuffle_loss

MULTI_PASS_JOBS = (
    "apply_employee_changes",
    "deidentified_pay_release",
    "erase_deleted_employees",
    "incremental_department_aggregations",
    "link_extract_records",
    "login_archive_load",
    "measure_correlations",
    "mentor_chains",
    "mentoring_networks",
)


def test_jobs_recover_from_lost_shuffle_output(spark, awkward_dir):
    jobs = get_all_jobs()
    assert_same_rows_under_shuffle_loss(
        spark,
        {name: partial(jobs[name], spark, awkward_dir) for name in MULTI_PASS_JOBS},
    )
