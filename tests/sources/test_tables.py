"""Tests for reading tables with their declared schemas."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sparkroster.sources.schemas import EMPLOYEES_SCHEMA
from sparkroster.sources.tables import read_employee_records, read_table, stream_table
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_employee, create_dataframe


def test_int_ids_are_widened_to_bigint(spark, tmp_path):
    employees_df = create_dataframe(spark, [make_employee(1), make_employee(None)])
    employees_df.withColumn("id", F.col("id").cast("int")).write.parquet(
        str(tmp_path / "narrow")
    )
    result_df = read_employee_records(spark, str(tmp_path / "narrow"))
    assert result_df.schema == EMPLOYEES_SCHEMA
    assert_rows_equal(result_df, employees_df)


def test_missing_table_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "employees")
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "employees")
