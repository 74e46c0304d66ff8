"""Company-wide senior employee flags and seniority-based department mentor assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import seniority_order
from sparkroster.operators.joins import join_summary
from sparkroster.operators.ranking import Cutoff, find_cutoff, flag_top_n
from sparkroster.operators.records import add_derived_columns, with_department
from sparkroster.rules import DEFAULT_RULES, Rules
from sparkroster.sources.outputs import publish
from sparkroster.sources.tables import read_clean_employees


def compute_senior_cutoff(records: DataFrame, rules: Rules = DEFAULT_RULES) -> Cutoff:
    """Scan the records for the company-wide top-N seniority cutoff; ties go to the smaller id."""
    return find_cutoff(records, seniority_order(), rules.senior_count)


def flag_seniors(
    records: DataFrame, cutoff: Cutoff | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `is_senior_employee`: in the top N by seniority and above the project threshold.

    The flag is set per record, not per id, and is null for a top-N record with a null project
    count. Pass `cutoff` if `compute_senior_cutoff` has already scanned these records.
    """
    flag_col = "is_senior_employee"
    flagged = flag_top_n(
        records, cutoff or compute_senior_cutoff(records, rules), flag_col
    )
    is_experienced = F.col("projects_completed") > rules.senior_projects
    return flagged.withColumn(flag_col, F.col(flag_col) & is_experienced)


def employee_with_mentor_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish all clean records with the `is_senior_employee` flag."""
    records = add_derived_columns(read_clean_employees(spark, data_dir), rules)
    stored = publish(
        flag_seniors(records, rules=rules), "employee_with_mentor_flags", output_dir
    )
    return stored.select("id", "projects_completed", "is_senior_employee")


def assign_department_mentors(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the department's most experienced member as `mentor_id`, with their `mentor_projects`.

    Both are null on the mentor's own records, when the department is null, or when no one in the
    department exceeds the project threshold.
    """
    records = with_department(records)
    mentors = (
        records.filter(F.isnotnull("department"))
        .filter(F.col("projects_completed") > rules.senior_projects)
        .groupBy("department", "projects_completed")
        .agg(F.min("id").alias("id"))
        .groupBy("department")
        .agg(
            F.max_by("id", "projects_completed").alias("mentor_id"),
            F.max("projects_completed").alias("mentor_projects"),
        )
    )
    is_mentee = F.col("id") != F.col("mentor_id")
    return join_summary(records, mentors, ["department"], "left").withColumns(
        {
            name: F.when(is_mentee, F.col(name))
            for name in ("mentor_id", "mentor_projects")
        }
    )


def mentor_assignment(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each department's most experienced employee as mentor to its other members."""
    assigned = assign_department_mentors(read_clean_employees(spark, data_dir), rules)
    return assigned.select("id", "department", "mentor_id", "mentor_projects")
