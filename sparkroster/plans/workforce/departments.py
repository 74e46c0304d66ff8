"""Statistics per department. Records without a department form a separate group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import join_date, location
from sparkroster.functions.numbers import band_label
from sparkroster.operators.grouping import summary_aggregates
from sparkroster.operators.records import with_department
from sparkroster.rules import DEFAULT_RULES, Rules
from sparkroster.sources.outputs import publish
from sparkroster.sources.tables import read_clean_employees


def salary_statistics() -> list[Column]:
    """Return aggregate expressions for headcount and mean, maximum and minimum salary."""
    return [F.count("*").alias("employee_count"), *summary_aggregates("salary")]


def summarize_salaries(records: DataFrame) -> DataFrame:
    """Compute headcount and salary statistics per department."""
    return with_department(records).groupBy("department").agg(*salary_statistics())


def summarize_departments(records: DataFrame) -> DataFrame:
    """Aggregate headcount, salary, projects and satisfaction by department (batch or streaming)."""
    return (
        with_department(records)
        .groupBy("department")
        .agg(
            *salary_statistics(),
            F.sum("projects_completed").alias("total_projects"),
            F.avg("satisfaction_score").alias("avg_satisfaction"),
        )
    )


def department_aggregations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish headcount, salary, project and satisfaction statistics per department."""
    summary = summarize_departments(read_clean_employees(spark, data_dir))
    return publish(summary.orderBy("department"), "department_aggregations", output_dir)


def profile_departments(records: DataFrame) -> DataFrame:
    """Build one nested row per department: salary range, headcount by location and hires by year.

    The map and array are collected from pre-aggregated counts, so their size depends on the number
    of locations and years rather than the number of records.
    """
    group_keys = ["department", "location", "join_year"]
    counts = (
        with_department(records)
        .groupBy("department", location(), F.year(join_date()).alias("join_year"))
        .agg(
            F.count("*").alias("hires"),
            F.min("salary").alias("lowest"),
            F.max("salary").alias("highest"),
        )
    )
    salary_range = [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    subtotals = counts.groupingSets(
        [["department", "location"], ["department", "join_year"]], *group_keys
    ).agg(F.sum("hires").alias("hires"), *salary_range)

    def collect_entries(key: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(key).isNotNull(), F.struct(key, "hires")))
        )

    return subtotals.groupBy("department").agg(
        F.struct(*salary_range).alias("salary_range"),
        F.map_from_entries(collect_entries("location")).alias("headcount_by_location"),
        collect_entries("join_year").alias("hires_by_year"),
    )


def department_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested profile per department."""
    return profile_departments(read_clean_employees(spark, data_dir))


def pivot_age_by_salary(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count employees by department and age group, pivoted on salary category."""
    category = band_label(F.col("salary"), rules.salary_categories)
    category_counts = [
        F.count_if(category == label).alias(f"{label.lower()}_count")
        for label in rules.salary_categories.labels
    ]
    age_group = band_label(F.col("age"), rules.age_groups).alias("age_group")
    return (
        with_department(records).groupBy("department", age_group).agg(*category_counts)
    )


def age_salary_crosstab(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate age groups and salary categories within each department."""
    return pivot_age_by_salary(read_clean_employees(spark, data_dir), rules)
