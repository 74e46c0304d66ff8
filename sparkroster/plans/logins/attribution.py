"""Attribute each login to the employee's department as of the login time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import department
from sparkroster.functions.times import utc_date
from sparkroster.operators.as_of import join_as_of
from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import StoredLookup
from sparkroster.plans.changes.feed import is_upsert, filter_valid_changes
from sparkroster.plans.logins.traffic import deduplicate_logins
from sparkroster.sources.storage import materialize
from sparkroster.sources.tables import read_table


def count_logins_by_department(
    events: DataFrame, employees: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count logins by UTC date and the employee's department as of the login time.

    The stored department applies until an id's first change, and a delete sets it to null. Most
    logins precede any change, so they are resolved with an equi-join and aggregated immediately.
    Only the remaining logins keep their id and timestamp for an as-of join with the changes.
    """
    department_changes = filter_valid_changes(changes).select(
        "id",
        F.col("changed_at").alias("at"),
        "change_id",
        F.when(is_upsert(), department()).alias("department"),
    )
    initial_departments = StoredLookup.of(
        _get_initial_departments(employees, department_changes)
    )
    logins = deduplicate_logins(events, "employee_id").toDF("at", "id")
    employee_ids = events.select(F.col("employee_id").alias("id"))
    follows_change = F.col("at") >= F.col("first_change_at")
    counts = materialize(
        initial_departments.join(logins, ["id"], "left", census=employee_ids)
        .groupBy(
            utc_date("at").alias("login_date"),
            "department",
            *(F.when(follows_change, F.col(name)).alias(name) for name in ("id", "at")),
        )
        .agg(F.count("*").alias("login_count")),
        "logins",
    )
    post_change = counts.filter(F.isnotnull("id")).drop("department")
    attributed = [
        counts.filter(F.isnull("id")),
        join_as_of(
            post_change, department_changes, key="id", time="at", tie_break="change_id"
        ),
    ]
    return (
        union_all(attributed)
        .groupBy("login_date", "department")
        .agg(F.sum("login_count").alias("login_count"))
    )


def _get_initial_departments(
    employees: DataFrame, department_changes: DataFrame
) -> DataFrame:
    """Return each id's `first_change_at` and stored `department` (the minimum on conflict)."""
    return (
        union_all(
            [
                employees.select("id", department()),
                department_changes.select("id", "at"),
            ]
        )
        .filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.min("department").alias("department"),
            F.min("at").alias("first_change_at"),
        )
    )


def logins_by_department_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily logins by each employee's department as of the login time."""
    return count_logins_by_department(
        read_table(spark, data_dir, "login_events"),
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "employee_changes"),
    )
