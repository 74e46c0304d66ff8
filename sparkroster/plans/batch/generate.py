"""Synthetic input data for smoke-testing and load-testing the batch pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sparkroster.functions.employee import metadata_value
from sparkroster.plans.batch.run import count_datasets, run_batch
from sparkroster.sources.generator import (
    DEFAULT_SEED,
    DEFAULT_SIZE,
    DEFAULT_TIME,
    generate_employees,
)
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.storage import join_path
from sparkroster.sources.tables import read_table


def write_synthetic_employees(
    folder: OutputFolder,
    num_rows: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_TIME,
) -> DataFrame:
    """Write `num_rows` synthetic records to the folder's `employees` table and return the table."""
    return folder.write(
        "employees", generate_employees(folder.spark, num_rows, seed, as_of)
    )


def run_batch_on_synthetic_data(
    output: OutputFolder,
    num_rows: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_TIME,
) -> dict[str, DataFrame]:
    """Write synthetic records under `input/` in the output folder, then run the batch on them."""
    input_folder = OutputFolder(output.spark, join_path(output.path, "input"))
    write_synthetic_employees(input_folder, num_rows, seed, as_of)
    return run_batch(input_folder.path_of("employees"), output)


def generate_employee_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic table with the employee table's row count, and return it flattened."""
    num_rows = read_table(spark, data_dir, "employees").count()
    synthetic_df = write_synthetic_employees(
        OutputFolder.at(spark, output_dir), num_rows, seed
    )
    nested_fields = {
        "metadata": [
            metadata_value(key).alias(key)
            for key in ("department", "level", "location")
        ],
        "address": ["address.*"],
    }
    return synthetic_df.select(
        *(
            field
            for name in synthetic_df.columns
            for field in nested_fields.get(name, [name])
        )
    )


def generate_and_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the batch on synthetic data with the same row count as the employee table."""
    num_rows = read_table(spark, data_dir, "employees").count()
    return count_datasets(
        run_batch_on_synthetic_data(OutputFolder.at(spark, output_dir), num_rows, seed)
    )
