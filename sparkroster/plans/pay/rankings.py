"""Salary rankings. All rankings are descending, with the highest salary at percentile 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import department
from sparkroster.functions.numbers import (
    is_finite,
    percent_rank_from_counts,
    ntile_from_counts,
)
from sparkroster.operators.percentiles import with_approx_percent_rank
from sparkroster.operators.ranking import top_ranked, with_rank_stats
from sparkroster.operators.records import with_department
from sparkroster.sources.tables import read_clean_employees

QUARTILES = 4


def _read_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_employees(spark, data_dir).select("id", department(), "salary")


def rank_in_department(records: DataFrame) -> DataFrame:
    """Add each salary's rank, percentile and relative deviation from the mean per department."""
    records = with_department(records)
    mean = F.col("group_sum") / F.col("group_size")
    return with_rank_stats(records, ["department"], "salary").select(
        *records.columns,
        F.col("rank").alias("rank_in_dept"),
        percent_rank_from_counts(F.col("rank") - 1, F.col("group_size")).alias(
            "salary_percentile"
        ),
        mean.alias("dept_avg_salary"),
        F.try_divide(F.col("salary") - mean, mean).alias("salary_vs_dept_avg"),
    )


def department_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each salary within its department and compare it with the department's mean."""
    return rank_in_department(_read_salaries(spark, data_dir))


def add_pay_quartiles(records: DataFrame) -> DataFrame:
    """Add the pay step (dense rank), quartile and cumulative distribution per department."""
    records = with_department(records)
    return with_rank_stats(records, ["department"], "salary", tie_break=["id"]).select(
        *records.columns,
        F.col("dense_rank").alias("pay_step"),
        ntile_from_counts(F.col("position"), F.col("group_size"), QUARTILES).alias(
            "quartile"
        ),
        (F.col("rows_through") / F.col("group_size")).alias("cumulative_share"),
    )


def department_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's pay step, quartile and cumulative distribution per department."""
    return add_pay_quartiles(_read_salaries(spark, data_dir))


def rank_in_company(records: DataFrame) -> DataFrame:
    """Rank records with a finite salary and add the payroll share at or above each salary."""
    return with_rank_stats(records.filter(is_finite("salary")), [], "salary").select(
        *records.columns,
        F.col("rank").alias("company_rank"),
        percent_rank_from_counts(F.col("rank") - 1, F.col("group_size")).alias(
            "salary_percentile"
        ),
        F.try_divide("sum_through", "group_sum").alias("payroll_share"),
    )


def company_salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salaries company-wide and report payroll concentration."""
    return rank_in_company(read_clean_employees(spark, data_dir).select("id", "salary"))


def department_top_earners(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """List the `top_n` highest-paid employees per department, including ties."""
    records = with_department(read_clean_employees(spark, data_dir))
    return top_ranked(records, ["department"], "salary", top_n).select(
        "department", F.col("rank").alias("rank_in_dept"), "id", "name", "salary"
    )


def approx_department_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each salary's percentile within its department without sorting the records."""
    salaries = _read_salaries(spark, data_dir)
    return with_approx_percent_rank(
        salaries, ["department"], "salary", "percentile_estimate"
    )
