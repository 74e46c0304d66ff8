"""Tests that update jobs are recoverable, idempotent and independent of batch boundaries."""

import pytest
from pyspark.sql import functions as F

from sparkroster.catalog import get_reference_sql
from sparkroster.plans.changes.incremental import (
    DepartmentStatistics,
    incremental_department_aggregations,
)
from sparkroster.plans.changes.merge import (
    get_current_records,
    employee_table,
    merge_changes,
    rejected_changes,
)
from sparkroster.plans.logins.last_seen import update_last_login
from sparkroster.plans.quality.duplicates import keep_latest_records
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.schemas import EMPLOYEE_COLUMNS
from sparkroster.sources.tables import read_clean_employees, read_table
from sparkroster.sources.versioned import VersionedTable
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.rows import INFINITY, delete, make_employee, create_dataframe, upsert


@pytest.fixture
def folder(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def feed(spark, *changes):
    return create_dataframe(spark, changes, "employee_changes")


def test_late_and_duplicate_changes_do_not_overwrite_newer_changes(spark, folder):
    employees_df = create_dataframe(
        spark,
        [
            make_employee(1),
            make_employee(1),
            make_employee(2),
            make_employee(3),
            make_employee(3),
        ],
    )
    initial_changes = [
        upsert(1, 5, 1, bonus=None),
        delete(2, 5, 2),
        upsert(3, 9, 3, name=None),
    ]
    late_changes = [upsert(4, 1, 1, age=50), upsert(5, 1, 2), upsert(6, 1, 4)]
    merge_changes(folder, employees_df, feed(spark, *initial_changes))
    merged_df = merge_changes(
        folder, employees_df, feed(spark, *initial_changes, *late_changes)
    )
    expected = [
        make_employee(1, bonus=None),
        make_employee(3),
        make_employee(3),
        make_employee(4),
    ]
    assert_rows_equal(
        merged_df.select(*EMPLOYEE_COLUMNS), create_dataframe(spark, expected)
    )
    assert_rows_equal(
        rejected_changes(folder).read().select("change_id", "reasons"),
        [(3, "null_name")],
    )


def test_rejected_changes_accumulate_across_feeds_without_duplicates(spark, folder):
    employees_df = create_dataframe(spark, [make_employee(1)])
    for changes in (
        [upsert(1, 1, 1, age=None)] * 2,
        [delete(2, 1, None)],
        [upsert(3, 2, 1)],
    ):
        merge_changes(folder, employees_df, feed(spark, *changes))
    rejected_df = rejected_changes(folder).read().select("change_id", "reasons")
    assert_rows_equal(rejected_df, [(1, "null_age"), (2, "null_id")])


def test_merging_one_change_writes_one_row(spark, folder):
    employees_df = create_dataframe(
        spark, [make_employee(employee_id) for employee_id in range(50)]
    )
    merge_changes(folder, employees_df, feed(spark, delete(1, 1, 1)))
    files_before = set(employee_table(folder).read_unfolded().inputFiles())
    assert (
        merge_changes(folder, employees_df, feed(spark, upsert(2, 1, 2))).count() == 49
    )
    new_files = set(employee_table(folder).read_unfolded().inputFiles()) - files_before
    assert_rows_equal(spark.read.parquet(*new_files).select("id"), [(2,)])


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, folder):
    employees_df = create_dataframe(spark, [make_employee(1)])
    changes_df = feed(spark, upsert(1, 1, 2))
    failing_df = changes_df.withColumn("bonus", F.raise_error("stopped").cast("float"))
    with pytest.raises(Exception, match="stopped"):
        merge_changes(folder, employees_df, failing_df)
    assert_rows_equal(
        get_current_records(employee_table(folder).read()).select("id"), [(1,)]
    )
    assert_rows_equal(
        merge_changes(folder, employees_df, changes_df).select("id"), [(1,), (2,)]
    )


def test_statistics_are_independent_of_batch_boundaries(spark, awkward_dir):
    statistics_df = incremental_department_aggregations(spark, awkward_dir, batches=4)
    assert_matches_sql(
        statistics_df,
        get_reference_sql(incremental_department_aggregations),
        awkward_dir,
    )


def test_statistics_are_correct_after_batch_failure_and_replay(
    spark, folder, monkeypatch
):
    salaries = {
        1: ("Legal", 10),
        2: ("Legal", 30),
        3: ("Legal", INFINITY),
        4: ("Depot", 50),
    }
    employees = [
        make_employee(employee_id, department, salary=salary)
        for employee_id, (department, salary) in salaries.items()
    ]
    batch_df = feed(
        spark, delete(1, 1, 3), upsert(2, 1, 4, department="Legal", salary=20)
    )
    statistics = DepartmentStatistics.at(folder)
    statistics.start(create_dataframe(spark, employees))

    def fail_replace(*_):
        raise OSError("stopped between the ledger and the totals")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, "replace", fail_replace)
        statistics.apply(batch_df)
    for _ in range(2):
        statistics.apply(batch_df)
        assert_rows_equal(statistics.read(), [("Legal", 3, 20.0, 30.0, 10.0)])


def test_deduplication_is_idempotent(spark, awkward_dir, folder):
    deduplicated_df = folder.write(
        "once", keep_latest_records(read_clean_employees(spark, awkward_dir))
    )
    assert_rows_equal(
        keep_latest_records(deduplicated_df),
        deduplicated_df.withColumn("dropped_count", F.lit(0)),
    )


def test_update_last_login_preserves_other_columns_and_is_idempotent(
    spark, awkward_dir
):
    employees_df = read_clean_employees(spark, awkward_dir)
    events_df = read_table(spark, awkward_dir, "login_events")
    updated_df = update_last_login(employees_df, events_df).drop("previous_login")
    assert_rows_equal(updated_df.drop("last_login"), employees_df.drop("last_login"))
    assert_rows_equal(
        update_last_login(updated_df, events_df).drop("previous_login"), updated_df
    )
