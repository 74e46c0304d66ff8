"""Referential integrity checks for employee and office foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import location
from sparkroster.operators.grouping import union_all
from sparkroster.sources.tables import read_table


def find_orphans(
    foreign_keys: Mapping[str, DataFrame], parent_keys: DataFrame
) -> DataFrame:
    """Return non-null foreign keys missing from `parent_keys`, with row counts per source field.

    Each input DataFrame must have a single column. Both sides are deduplicated before the join to
    avoid skew from hot keys.
    """
    key_counts = (
        union_all(
            df.toDF("value").withColumn("source_field", F.lit(name))
            for name, df in foreign_keys.items()
        )
        .filter(F.col("value").isNotNull())
        .groupBy("source_field", "value")
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(
        parent_keys.toDF("value").distinct(), "value", "left_anti"
    ).select(
        "source_field",
        F.col("value").cast("string").alias("missing_value"),
        "row_count",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employee IDs and office codes that are referenced but do not exist."""
    employees = read_table(spark, data_dir, "employees")
    logins = read_table(spark, data_dir, "login_events")
    mentor_links = read_table(spark, data_dir, "mentor_links")
    offices = read_table(spark, data_dir, "offices")
    office_codes = {
        "employees.location": employees.select(location()),
        "login_events.office_code": logins.select("office_code"),
    }
    employee_ids = {
        "login_events.employee_id": logins.select("employee_id"),
        "mentor_links.mentee_id": mentor_links.select("mentee_id"),
        "mentor_links.mentor_id": mentor_links.select("mentor_id"),
    }
    unknown_offices = find_orphans(office_codes, offices.select("office_code"))
    return unknown_offices.unionByName(
        find_orphans(employee_ids, employees.select("id"))
    )
