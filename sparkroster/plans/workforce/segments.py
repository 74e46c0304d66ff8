"""Performance segments. Filters use simple comparisons to allow Parquet predicate pushdown."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import (
    department,
    is_high_performer,
    is_underperformer,
)
from sparkroster.operators.records import add_derived_columns, with_department
from sparkroster.rules import DEFAULT_RULES, Rules
from sparkroster.sources.outputs import publish
from sparkroster.sources.tables import read_clean_employees

_PERFORMANCE_COLUMNS = ("projects_completed", "satisfaction_score")


def select_high_performers(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return active employees above both the project count and satisfaction thresholds."""
    return records.filter(is_high_performer(rules))


def high_performers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the full records of the high performers."""
    records = add_derived_columns(read_clean_employees(spark, data_dir), rules)
    published = publish(
        select_high_performers(records, rules), "high_performers", output_dir
    )
    return published.select("id", "name", department(), "salary", *_PERFORMANCE_COLUMNS)


def select_underperformers(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return employees, active or not, below either the project count or satisfaction threshold."""
    return records.filter(is_underperformer(rules))


def underperformers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the full records of the underperformers."""
    records = add_derived_columns(read_clean_employees(spark, data_dir), rules)
    published = publish(
        select_underperformers(records, rules), "underperformers", output_dir
    )
    return published.select(
        "id", "name", department(), "is_active", *_PERFORMANCE_COLUMNS
    )


def count_segments(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the records in each segment per department; segments may overlap."""
    return (
        with_department(records)
        .groupBy("department")
        .agg(
            F.count("*").alias("employee_count"),
            F.count_if("is_active").alias("active_count"),
            F.count_if(F.col("salary") > rules.well_paid_salary).alias(
                "well_paid_count"
            ),
            F.count_if(is_high_performer(rules)).alias("high_performer_count"),
            F.count_if(is_underperformer(rules)).alias("underperformer_count"),
        )
    )


def department_segment_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active, well-paid, high-performing and underperforming employees per department."""
    return count_segments(read_clean_employees(spark, data_dir), rules)
