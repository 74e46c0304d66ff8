"""Record-level views of the workforce: derived, flattened, filtered and enriched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import location
from sparkroster.operators.records import (
    DERIVED_COLUMNS,
    add_derived_columns,
    flatten_address,
    flatten_metadata,
    with_department,
)
from sparkroster.rules import DEFAULT_RULES, Rules
from sparkroster.sources.outputs import publish
from sparkroster.sources.tables import read_clean_employees, read_table


def derived_employee_columns(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive a display name, age group, salary category and performance flag per clean record."""
    derived = add_derived_columns(read_clean_employees(spark, data_dir), rules)
    return derived.select("id", "age", "salary", *DERIVED_COLUMNS)


def flattened_employee_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the clean records with the metadata map flattened into typed columns."""
    flattened = flatten_metadata(
        add_derived_columns(read_clean_employees(spark, data_dir), rules)
    )
    return publish(flattened, "flattened_employee_data", output_dir).drop(
        *DERIVED_COLUMNS
    )


def filter_high_earners(
    records: DataFrame, department: str, salary_limit: float
) -> DataFrame:
    """Return records in `department` (exact match) with a salary strictly above `salary_limit`."""
    return with_department(records).filter(
        (F.col("department") == department) & (F.col("salary") > salary_limit)
    )


def department_salary_filter(
    spark: SparkSession,
    data_dir: str,
    department: str = "Engineering",
    salary_limit: float = 50_000,
) -> DataFrame:
    """List one department's employees who earn more than a given salary."""
    earners = filter_high_earners(
        read_clean_employees(spark, data_dir), department, salary_limit
    )
    return earners.select("id", "name", "salary", location())


def summarize_cities(records: DataFrame) -> DataFrame:
    """Compute headcount, mean salary and address coverage per home city."""
    return (
        flatten_address(records)
        .groupBy("city")
        .agg(
            F.count("*").alias("employee_count"),
            F.avg("salary").alias("avg_salary"),
            F.count_distinct("zip_code").alias("zip_code_count"),
            F.count_if(F.isnull("street")).alias("missing_street_count"),
        )
    )


def address_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the employees by the home city in their address."""
    return summarize_cities(read_clean_employees(spark, data_dir))


def join_offices(records: DataFrame, offices: DataFrame) -> DataFrame:
    """Left join office details on location code; unmatched records get null office details."""
    return (
        records.withColumn("location", location())
        .join(offices, F.col("location") == F.col("office_code"), "left")
        .withColumns(
            {
                "office_known": F.col("office_code").isNotNull(),
                "lives_in_office_city": F.col("address.city") == F.col("office_city"),
            }
        )
        .drop("office_code")
    )


def office_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean record with the office details for its location code."""
    offices = read_table(spark, data_dir, "offices")
    return join_offices(read_clean_employees(spark, data_dir), offices).select(
        "id",
        "location",
        "office_known",
        "office_city",
        "territory",
        "utc_offset_minutes",
        "lives_in_office_city",
    )
