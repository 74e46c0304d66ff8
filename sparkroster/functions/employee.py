"""Row-level column expressions for employee records."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkroster.functions.text import parse_integer
from sparkroster.rules import (
    CRITICAL_COLUMNS,
    DEFAULT_RULES,
    EXPECTED_RANGES,
    PerformanceThresholds,
    Rules,
)


def metadata_value(key: str) -> Column:
    """Look up a metadata value by exact key; null if the map is null or the key is missing."""
    return F.col("metadata")[key]


def department() -> Column:
    """Return the raw department from the metadata, aliased as `department`."""
    return metadata_value("department").alias("department")


def location() -> Column:
    """Return the raw office code from the metadata, aliased as `location`."""
    return metadata_value("location").alias("location")


def level() -> Column:
    """Parse the job level from the metadata; null if it is not a valid integer."""
    return parse_integer(metadata_value("level")).alias("level")


def join_date() -> Column:
    """Cast `join_date` to a date, or null if malformed. Flat sources store it as a string."""
    return F.col("join_date").try_cast("date")


def skill_set() -> Column:
    """Return the distinct non-null skills in ascending order; empty if `skills` is null."""
    skills = F.coalesce("skills", F.array().cast("array<string>"))
    return F.sort_array(F.array_except(skills, F.array(F.lit(None).cast("string"))))


def critical_failures() -> dict[str, Column]:
    """Map each critical check's name to a predicate that is true when a record fails it."""
    null_checks = {
        f"null_{column}": F.col(column).isNull() for column in CRITICAL_COLUMNS
    }
    return {**null_checks, "nan_salary": F.isnan("salary")}


def is_clean() -> Column:
    """Check that the record passes all critical checks. Null checks are pushed down to Parquet."""
    return reduce(operator.and_, (~failed for failed in critical_failures().values()))


def rejection_reasons() -> Column:
    """Return the comma-separated names of the failed critical checks; null for a clean record."""
    reasons = [F.when(check, name) for name, check in critical_failures().items()]
    return F.when(~is_clean(), F.concat_ws(",", *reasons))


def is_in_range(column: str) -> Column:
    """Check whether the column is within its expected range; false for NaN, null for null."""
    return F.col(column).between(*EXPECTED_RANGES[column])


def exceeds_thresholds(thresholds: PerformanceThresholds) -> Column:
    """Check whether completed projects and satisfaction score both exceed their thresholds."""
    return (F.col("projects_completed") > thresholds.projects) & (
        F.col("satisfaction_score") > thresholds.satisfaction
    )


def is_high_performer(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the employee is active and exceeds the high-performer thresholds."""
    return exceeds_thresholds(rules.high_performer) & F.col("is_active")


def is_underperformer(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether either completed projects or satisfaction score is below its threshold."""
    return (F.col("projects_completed") < rules.underperformer.projects) | (
        F.col("satisfaction_score") < rules.underperformer.satisfaction
    )


def seniority_order() -> Column:
    """Build an ascending sort key: most completed projects first, nulls last, ties broken by id."""
    projects = F.col("projects_completed").cast("bigint")
    return F.struct(projects.isNull().alias("unknown"), (-projects).alias("lack"), "id")
