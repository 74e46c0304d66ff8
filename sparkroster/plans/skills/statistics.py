"""Statistics per skill."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkroster.functions.employee import department, skill_set
from sparkroster.operators.joins import join_null_safe
from sparkroster.operators.records import with_department
from sparkroster.sources.outputs import publish
from sparkroster.sources.storage import materialize
from sparkroster.sources.tables import read_clean_employees


def summarize_skills(records: DataFrame) -> DataFrame:
    """Return each skill's frequency, mean salary and departments, most frequent first.

    All array elements are counted, including duplicates and nulls. Pre-aggregating by skill and
    department collects each department name once per skill instead of once per record.
    """
    per_department = (
        with_department(records)
        .select(F.explode("skills").alias("skill"), "department", "salary")
        .groupBy("skill", "department")
        .agg(F.count("*").alias("listings"), F.sum("salary").alias("payroll"))
    )
    return (
        per_department.groupBy("skill")
        .agg(
            F.sum("listings").alias("skill_count"),
            (F.sum("payroll") / F.sum("listings")).alias("avg_salary_for_skill"),
            F.sort_array(F.collect_list("department")).alias("departments_using_skill"),
        )
        .orderBy(F.desc("skill_count"), "skill")
    )


def skill_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the frequency, mean salary and departments for each skill."""
    summary = summarize_skills(read_clean_employees(spark, data_dir))
    return publish(summary, "skill_statistics", output_dir)


def select_skill_holders(records: DataFrame, skill: str) -> DataFrame:
    """Return active employees whose skills contain an exact match for `skill`."""
    return records.filter(F.col("is_active") & F.array_contains("skills", skill))


def skill_holder_search(
    spark: SparkSession, data_dir: str, skill: str = "Query Tuning"
) -> DataFrame:
    """Find the active employees who list a given skill."""
    holders = select_skill_holders(read_clean_employees(spark, data_dir), skill)
    return holders.select("id", "name", department(), "skills")


def _aggregate_holders_by_department(records: DataFrame) -> DataFrame:
    """Aggregate `holder_count` and `payroll` by department and skill, then join the
    department-level headcount (`staff`) and `mean_salary`.

    A null sentinel skill is appended to each record so the same scan also yields department totals.
    """
    skills_with_sentinel = F.array_append(skill_set(), F.lit(None).cast("string"))
    counts = materialize(
        with_department(records)
        .select("department", F.explode(skills_with_sentinel).alias("skill"), "salary")
        .groupBy("department", "skill")
        .agg(F.count("*").alias("holder_count"), F.sum("salary").alias("payroll")),
        "holders",
    )
    department_totals = counts.filter(F.isnull("skill")).select(
        "department",
        F.col("holder_count").alias("staff"),
        (F.col("payroll") / F.col("holder_count")).alias("mean_salary"),
    )
    return join_null_safe(
        counts.filter(F.isnotnull("skill")), department_totals, ["department"]
    )


def compute_skill_premiums(records: DataFrame) -> DataFrame:
    """Compute each skill's average pay premium as a fraction of each employee's department mean."""
    excess_pay = F.col("payroll") - F.col("holder_count") * F.col("mean_salary")
    premium_sum = F.try_divide(excess_pay, "mean_salary")
    valid_count = F.when(premium_sum.isNotNull(), F.col("holder_count"))
    return (
        _aggregate_holders_by_department(records)
        .groupBy("skill")
        .agg(
            F.sum("holder_count").alias("holder_count"),
            (F.sum(premium_sum) / F.sum(valid_count)).alias("avg_premium"),
        )
    )


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each skill's pay premium relative to the department mean."""
    return compute_skill_premiums(read_clean_employees(spark, data_dir))


def find_top_skills(records: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` skills per department by employee count, breaking ties by skill name."""
    rank_window = Window.partitionBy("department").orderBy(
        F.desc("holder_count"), "skill"
    )
    return (
        _aggregate_holders_by_department(records)
        .select(
            "department",
            F.row_number().over(rank_window).alias("place"),
            "skill",
            "holder_count",
            (F.col("holder_count") / F.col("staff")).alias("holder_share"),
        )
        .filter(F.col("place") <= top_n)
    )


def department_top_skills(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """List the most common skills in each department, up to `places` per department."""
    return find_top_skills(read_clean_employees(spark, data_dir), places)
