"""Payroll totals at every aggregation level of department and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import department, location
from sparkroster.functions.numbers import sum_or_zero
from sparkroster.sources.tables import read_clean_employees

# Cube grain names, indexed by grouping id.
AGGREGATION_LEVELS = ("both", "department", "location", "company")


def build_compensation_cube(records: DataFrame) -> DataFrame:
    """Sum salaries and bonuses by department and location, with subtotals and a grand total.

    Pre-aggregating at the finest grain keeps the cube from expanding every record into four rows.
    """
    bonus = F.when(~F.isnan("bonus"), F.col("bonus"))
    aggregations = {
        "employee_count": F.count("*"),
        "total_salary": F.sum("salary"),
        "bonus_count": F.count(bonus),
        "total_bonus": sum_or_zero(bonus),
    }
    return (
        records.groupBy(department(), location())
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .cube("department", "location")
        .agg(
            F.get(F.lit(list(AGGREGATION_LEVELS)), F.grouping_id().cast("int")).alias(
                "grain"
            ),
            *(F.sum(name).alias(name) for name in aggregations),
        )
        .select("grain", "department", "location", *aggregations)
    )


def compensation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum salaries and bonuses by department and location, with all subtotals."""
    return build_compensation_cube(read_clean_employees(spark, data_dir))
