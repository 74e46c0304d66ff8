"""Export of clean records to multiple file formats, with control totals for reconciliation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.numbers import sum_or_zero
from sparkroster.operators.grouping import union_all
from sparkroster.sources.outputs import OutputFolder, run_concurrently
from sparkroster.sources.tables import read_clean_employees

BUILT_IN_FORMATS = ("parquet", "orc", "json")


def export_records(
    records: DataFrame,
    output_dir: str | None,
    formats: Sequence[str] = BUILT_IN_FORMATS,
) -> dict[str, DataFrame]:
    """Write `clean_employees` in each format and return the written datasets keyed by format.

    Formats that the cluster does not support are rejected before anything is written.
    """
    spark = records.sparkSession
    path = OutputFolder.at(spark, output_dir).path
    folders = [OutputFolder(spark, path, file_format) for file_format in formats]
    write_tasks = {
        folder.file_format: partial(folder.write, "clean_employees", records)
        for folder in folders
    }
    return run_concurrently(spark, write_tasks)


def compute_control_totals(records: DataFrame) -> DataFrame:
    """Return one row of control totals that detect lost rows, precision, nulls or nested values."""

    def count_entries(column: str) -> Column:
        return sum_or_zero(F.when(F.col(column).isNotNull(), F.size(column)))

    return records.agg(
        F.count("*").alias("row_count"),
        F.sum("salary").alias("total_salary"),
        F.sum("rating").alias("total_rating"),
        sum_or_zero(F.char_length("name")).alias("name_characters"),
        count_entries("skills").alias("skill_entries"),
        F.count_if(F.col("skills").isNull()).alias("null_skill_lists"),
        count_entries("metadata").alias("metadata_entries"),
        F.count("address.city").alias("city_count"),
        F.max("last_login").alias("latest_login"),
    )


def export_output_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Sequence[str] = BUILT_IN_FORMATS,
) -> DataFrame:
    """Export the clean records in each format and return the control totals of every export."""
    exports = export_records(read_clean_employees(spark, data_dir), output_dir, formats)
    return union_all(
        compute_control_totals(exported_df).select(
            F.lit(file_format).alias("file_format"), "*"
        )
        for file_format, exported_df in exports.items()
    )
