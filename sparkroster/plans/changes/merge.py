"""Maintain the stored employee table by merging the change feed into it.

The table shares the feed's schema. Unchanged records have a null `change_id`; every other id has
one row, its latest change. Deleted ids remain as tombstones that `get_current_records` filters out.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkroster.functions.employee import department
from sparkroster.functions.times import utc_date
from sparkroster.operators.joins import join_summary
from sparkroster.plans.changes.feed import (
    each_once,
    filter_invalid_changes,
    is_delete,
    last_changes,
    filter_valid_changes,
)
from sparkroster.sources.outputs import OutputFolder, run_concurrently
from sparkroster.sources.schemas import EMPLOYEE_CHANGES_SCHEMA
from sparkroster.sources.tables import read_clean_employees, read_table
from sparkroster.sources.versioned import VersionedTable

# The date of the end-of-day `employees` snapshot, and the default as-of date for audits.
BASE_DAY = date(2025, 12, 31)
CLOSING_DAY = date(2026, 1, 31)
REJECTED_CHANGES_SCHEMA = StructType(list(EMPLOYEE_CHANGES_SCHEMA)).add(
    "reasons", "string"
)


def to_baseline_rows(records: DataFrame) -> DataFrame:
    """Convert employee records to the table schema, leaving the change columns null."""
    return records.to(EMPLOYEE_CHANGES_SCHEMA)


def resolve_changes(rows: DataFrame) -> DataFrame:
    """Resolve existing rows and valid changes into the new table state.

    The latest change for an id replaces all its other rows. Duplicate or out-of-order changes do
    not affect the result, which makes the merge idempotent.
    """
    changes = rows.filter(F.isnotnull("change_id"))
    changed_ids = changes.select("id").distinct()
    unchanged = join_summary(
        rows.filter(F.isnull("change_id")), changed_ids, ["id"], "left_anti"
    )
    return unchanged.unionByName(last_changes(changes))


def get_current_records(rows: DataFrame) -> DataFrame:
    """Return the current employee records, excluding tombstones."""
    return rows.filter(~is_delete())


def employee_table(folder: OutputFolder) -> VersionedTable:
    """Return the versioned employee table in an output folder."""
    return folder.table("employee_table", EMPLOYEE_CHANGES_SCHEMA, resolve_changes)


def rejected_changes(folder: OutputFolder) -> VersionedTable:
    """Return the deduplicated table of invalid changes from all merges, with their `reasons`."""
    return folder.table("rejected_changes", REJECTED_CHANGES_SCHEMA, each_once)


def merge_changes(
    output: OutputFolder, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge `changes` into the folder's employee table and return its current records.

    The table is initialized from `records` if it does not exist. Later merges are incremental and
    write little more than their own changes. Invalid changes are added to `rejected_changes`.
    """
    table = employee_table(output)
    rejects = rejected_changes(output)

    def merge_valid() -> None:
        if table.next_version() == 0:
            table.replace(0, to_baseline_rows(records))
        table.merge(table.next_version(), filter_valid_changes(changes))

    def quarantine_invalid() -> None:
        rejects.merge(rejects.next_version(), filter_invalid_changes(changes))

    run_concurrently(
        output.spark, {"merge": merge_valid, "set_aside": quarantine_invalid}
    )
    return get_current_records(table.read())


def apply_employee_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed of upserts and deletes into the stored employee table."""
    merged = merge_changes(
        OutputFolder.at(spark, output_dir),
        read_clean_employees(spark, data_dir),
        read_table(spark, data_dir, "employee_changes"),
    )
    return _select_summary_columns(merged)


def reconstruct_records(
    records: DataFrame, changes: DataFrame, day: date, base_day: date
) -> DataFrame:
    """Reconstruct the records as of the end of a UTC day, including late-arriving changes.

    `records` is the snapshot at the end of `base_day`. Changes cannot be rolled back, so an earlier
    `day` raises a ValueError.
    """
    if day < base_day:
        raise ValueError(
            f"cannot go back to {day}: the records are those of {base_day}"
        )
    applicable = filter_valid_changes(changes).filter(
        utc_date("changed_at") <= F.lit(day)
    )
    return get_current_records(
        resolve_changes(to_baseline_rows(records).unionByName(applicable))
    )


def employees_as_of(
    spark: SparkSession,
    data_dir: str,
    day: date = CLOSING_DAY,
    base_day: date = BASE_DAY,
) -> DataFrame:
    """Reconstruct the employee table as of the end of `base_day` or any later day, for audits."""
    records = read_clean_employees(spark, data_dir)
    changes = read_table(spark, data_dir, "employee_changes")
    return _select_summary_columns(reconstruct_records(records, changes, day, base_day))


def _select_summary_columns(records: DataFrame) -> DataFrame:
    last_change_id = F.col("change_id").alias("last_change_id")
    return records.select(
        "id", "name", "age", "salary", "is_active", department(), last_change_id
    )
