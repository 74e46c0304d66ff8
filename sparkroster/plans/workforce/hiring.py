"""Hiring trends over time. Placeholder and future join dates are included as is."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sparkroster.functions.employee import join_date
from sparkroster.operators.records import with_department
from sparkroster.operators.sequences import ordered_window
from sparkroster.sources.outputs import publish
from sparkroster.sources.tables import read_clean_employees

MONTHS_PER_YEAR = 12
_EPOCH_MONTH = date(1970, 1, 1)


def count_monthly_hires(records: DataFrame) -> DataFrame:
    """Return the hire count and mean salary for each month with hires, in chronological order."""
    return (
        records.groupBy(
            F.year(join_date()).alias("join_year"),
            F.month(join_date()).alias("join_month"),
        )
        .agg(
            F.count("*").alias("hires_that_month"),
            F.avg("salary").alias("avg_salary_for_hires"),
        )
        .orderBy("join_year", "join_month")
    )


def hiring_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the number of hires and their mean salary per calendar month."""
    trends = count_monthly_hires(read_clean_employees(spark, data_dir))
    return publish(trends, "hiring_trends", output_dir)


def build_hiring_series(records: DataFrame) -> DataFrame:
    """Build each department's monthly time series from first to last hire, zero-filling gaps.

    The windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    month = (
        (F.year(join_date()) - _EPOCH_MONTH.year) * MONTHS_PER_YEAR
        + F.month(join_date())
        - 1
    )
    monthly_counts = (
        with_department(records)
        .filter(join_date().isNotNull())
        .groupBy("department", month.alias("month"))
        .agg(F.count("*").alias("hires"))
    )
    window = Window.partitionBy("department").orderBy("month")
    gap_months = F.coalesce(F.lead("month").over(window) - F.col("month") - 1, F.lit(0))
    series = (
        monthly_counts.withColumn("empty_after", gap_months)
        .withColumn("step", F.explode(F.sequence(F.lit(0), "empty_after")))
        .select(
            "department",
            (F.col("month") + F.col("step")).alias("month"),
            F.when(F.col("step") == 0, F.col("hires")).otherwise(0).alias("hires"),
        )
    )
    return series.select(
        "department",
        F.add_months(F.lit(_EPOCH_MONTH), "month").alias("month_start"),
        "hires",
        F.sum("hires").over(window).alias("cumulative_hires"),
        F.avg("hires").over(window.rowsBetween(-2, 0)).alias("avg_hires_3m"),
        (F.col("hires") - F.lag("hires", MONTHS_PER_YEAR).over(window)).alias(
            "change_on_year"
        ),
    )


def hiring_growth_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled monthly hires per department, with running totals and YoY changes."""
    return build_hiring_series(read_clean_employees(spark, data_dir))


def summarize_cohorts(records: DataFrame) -> DataFrame:
    """Compute retention, mean rating and mean completed projects per department and join year."""
    return (
        with_department(records)
        .groupBy("department", F.year(join_date()).alias("join_year"))
        .agg(
            F.count("*").alias("hires"),
            F.avg(F.col("is_active").cast("int")).alias("active_share"),
            F.try_divide(F.sum("rating").cast("double"), F.count("rating")).alias(
                "avg_rating"
            ),
            F.avg("projects_completed").alias("avg_projects"),
        )
    )


def hire_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and performance for each department's annual hiring cohorts."""
    return summarize_cohorts(read_clean_employees(spark, data_dir))


def compare_successive_hires(records: DataFrame) -> DataFrame:
    """Compare each hire with its department's previous and next hires, skipping null join dates."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "days_since_previous": F.datediff(
                "join_date", F.lag("join_date").over(window)
            ),
            "previous_salary": F.lag("salary").over(window),
            "next_salary": F.lead("salary").over(window),
        }

    hires = (
        with_department(records)
        .select("id", "department", join_date().alias("join_date"), "salary")
        .filter(F.col("join_date").isNotNull())
    )
    return (
        ordered_window(hires, ["department"], ["join_date", "id", "salary"])
        .with_nearby(build_lag_lead_columns, behind=1, ahead=1)
        .result()
        .select(
            "id",
            "department",
            "join_date",
            F.dayofmonth("join_date").alias("join_day"),
            "salary",
            "days_since_previous",
            "previous_salary",
            "next_salary",
        )
    )


def successive_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hire with the previous and next hires in the same department."""
    return compare_successive_hires(read_clean_employees(spark, data_dir))
