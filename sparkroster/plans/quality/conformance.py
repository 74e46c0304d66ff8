"""Validation of a dataset's stored schema against the expected schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkroster.operators.grouping import union_all
from sparkroster.sources.schemas import EMPLOYEES_SCHEMA
from sparkroster.sources.tables import table_path

EMPLOYEE_TABLES = ("employees", "employee_extract", "employee_changes")


class MissingColumnsError(ValueError):
    """Raised when a dataset is missing required columns."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a `MissingColumnsError` if `df` is missing any of `columns`.

    Reading with an explicit schema fills missing columns with nulls. Without this check, a run
    against the wrong table would drop every record and overwrite valid results with empty output.
    """
    present = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in present]
    if missing:
        raise MissingColumnsError(f"the input lacks the columns {', '.join(missing)}")


def compare_schema(
    df: DataFrame, expected_schema: StructType = EMPLOYEES_SCHEMA
) -> DataFrame:
    """Return one row per expected or actual column with both types, a `status` and a null count."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    null_counts = {
        name: F.count_if(F.isnull(_quote_identifier(name))) for name in actual_types
    }
    findings = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(expected_types.get(name)).cast("string").alias("expected_type"),
            F.lit(actual_types.get(name)).cast("string").alias("actual_type"),
            F.lit(
                _get_column_status(expected_types.get(name), actual_types.get(name))
            ).alias("status"),
            F.lit(null_counts.get(name)).cast("bigint").alias("null_count"),
        )
        for name in {**expected_types, **actual_types}
    ]
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _get_column_status(expected_type: str | None, actual_type: str | None) -> str:
    if actual_type is None:
        return "missing"
    if expected_type is None:
        return "extra"
    return "ok" if expected_type == actual_type else "wrong_type"


def schema_conformance(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = EMPLOYEE_TABLES
) -> DataFrame:
    """Report missing and extra columns, type mismatches and null counts for employee tables."""
    return union_all(
        compare_schema(spark.read.parquet(table_path(data_dir, name))).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
