"""Readers for input tables, each stored in the data directory as a NAME.parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from sparkroster.functions.employee import is_clean
from sparkroster.sources.schemas import EMPLOYEES_SCHEMA, TABLE_SCHEMAS
from sparkroster.sources.storage import join_path, glob_paths

FILES_PER_BATCH = 1000
# By default, streams skip files a week older than the newest one, such as moved or restored files.
_UNLIMITED_FILE_AGE = "3650000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_employee_records(spark: SparkSession, path: str) -> DataFrame:
    """Read employee records from any Parquet path, widening 32-bit ids to 64 bits."""
    return spark.read.schema(EMPLOYEES_SCHEMA).parquet(path)


def read_clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read employee records that pass the critical checks, keeping duplicate rows and ids."""
    return read_table(spark, data_dir, "employees").filter(is_clean())


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, with at most `files_per_batch` files per micro-batch."""
    # A stream source must be a directory or glob. This one-option glob also matches a single file.
    pattern = join_path(data_dir, f"{{{name}.parquet}}")
    if not glob_paths(spark, pattern):
        raise FileNotFoundError(f"no table to stream at {table_path(data_dir, name)}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(pattern)
    )
