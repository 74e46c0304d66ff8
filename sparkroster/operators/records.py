"""Row-level transformations of employee records. Each of these is a single projection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkroster.functions import employee
from sparkroster.functions.numbers import band_label
from sparkroster.rules import DEFAULT_RULES, Rules

DERIVED_COLUMNS = ("full_name", "age_group", "salary_category", "is_high_performer")


def drop_invalid(records: DataFrame) -> DataFrame:
    """Return the records that pass the critical checks."""
    return records.filter(employee.is_clean())


def select_invalid(records: DataFrame) -> DataFrame:
    """Return the records that fail a critical check, listing the failed checks in `reasons`."""
    return records.filter(~employee.is_clean()).withColumn(
        "reasons", employee.rejection_reasons()
    )


def add_derived_columns(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a display name, an age group, a salary category and a broad performance flag."""
    derived_exprs = (
        F.concat("name", F.lit(f" {rules.name_suffix}")),
        band_label(F.col("age"), rules.age_groups),
        band_label(F.col("salary"), rules.salary_categories),
        employee.exceeds_thresholds(rules.performance_flag),
    )
    return records.withColumns(dict(zip(DERIVED_COLUMNS, derived_exprs, strict=True)))


def flatten_metadata(records: DataFrame) -> DataFrame:
    """Flatten the metadata map into `dept`, `level` and `location`; other keys are dropped."""
    metadata_cols = {
        "dept": employee.department(),
        "level": employee.level(),
        "location": employee.location(),
    }
    return records.withColumns(metadata_cols).drop("metadata")


def flatten_address(records: DataFrame) -> DataFrame:
    """Flatten the address struct into columns, which are all null for a null address."""
    return records.select("*", "address.*").drop("address")


def with_department(records: DataFrame) -> DataFrame:
    """Add a `department` column from `dept` or `metadata`, if either is present."""
    if "dept" in records.columns:
        return records.withColumn("department", F.col("dept"))
    if "metadata" in records.columns:
        return records.withColumn("department", employee.department())
    return records
