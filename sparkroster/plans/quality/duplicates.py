"""Duplicate employee id detection and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.operators.grouping import last_per_key
from sparkroster.operators.joins import join_summary
from sparkroster.sources.outputs import publish
from sparkroster.sources.tables import read_clean_employees, read_table

# Keep the record with the latest login; the other columns are deterministic tie-breakers.
RECENCY_ORDER = ("last_login", "salary", "age", "name")


def report_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return one row per duplicate id with its row count and number of distinct versions.

    Duplicates are detected from the id column alone, so only their rows are compared in full.
    """
    duplicate_ids = (
        records.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    normalized = records.withColumn("metadata", F.sort_array(F.map_entries("metadata")))
    return (
        join_summary(normalized, duplicate_ids, ["id"])
        .distinct()
        .groupBy("id", "row_count")
        .agg(F.count("*").alias("version_count"))
        .withColumn("is_conflict", F.col("version_count") > 1)
    )


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate employee ids, distinguishing exact duplicates from conflicting versions."""
    return report_duplicate_ids(read_table(spark, data_dir, "employees"))


def keep_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per id, with the number of duplicates removed as `dropped_count`."""
    return last_per_key(
        records.drop("dropped_count"),
        ["id"],
        RECENCY_ORDER,
        dropped_count=F.count("*") - 1,
    )


def deduplicate_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest clean record for each employee."""
    deduplicated = keep_latest_records(read_clean_employees(spark, data_dir))
    stored = publish(deduplicated, "deduplicated_employees", output_dir)
    return stored.select("id", "name", "age", "salary", "last_login", "dropped_count")
