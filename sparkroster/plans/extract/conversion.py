"""Query the flat export directly or convert it to the nested employee schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import department
from sparkroster.functions.text import parse_iso_date
from sparkroster.operators.records import drop_invalid
from sparkroster.plans.workforce.departments import summarize_salaries
from sparkroster.sources.outputs import publish
from sparkroster.sources.schemas import EMPLOYEES_SCHEMA
from sparkroster.sources.tables import read_table


def extract_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and salary statistics per department from the flat export."""
    return summarize_salaries(
        drop_invalid(read_table(spark, data_dir, "employee_extract"))
    )


def convert_to_employee_schema(extract: DataFrame) -> DataFrame:
    """Convert every export row to the employee schema, filling missing columns with null."""
    metadata = F.map_from_arrays(F.array(F.lit("department")), F.array("department"))
    converted_columns = {
        "join_date": parse_iso_date(F.col("join_date")),
        "metadata": F.when(F.isnotnull("department"), metadata).otherwise(
            F.create_map()
        ),
    }
    return extract.withColumns(converted_columns).to(EMPLOYEES_SCHEMA)


def extract_to_nested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flat export with the nested schema so that the batch run can read it."""
    nested = convert_to_employee_schema(read_table(spark, data_dir, "employee_extract"))
    return publish(nested, "nested_extract", output_dir).select(
        "id",
        "name",
        "age",
        "salary",
        "is_active",
        "join_date",
        department(),
        F.size("metadata").alias("metadata_size"),
    )
