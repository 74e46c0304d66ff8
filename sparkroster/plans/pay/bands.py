"""Salary percentile bands and peer group outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import department, location, metadata_value
from sparkroster.functions.numbers import is_finite
from sparkroster.operators.joins import join_summary
from sparkroster.operators.percentiles import approx_percentiles, exact_percentiles
from sparkroster.operators.records import with_department
from sparkroster.sources.tables import read_clean_employees

BAND_PERCENTS = (10, 25, 50, 75, 90)
LOCATION_PERCENTS = (10, 50, 90, 99)


def compute_pay_bands(
    records: DataFrame, percentiles: Sequence[int] = BAND_PERCENTS
) -> DataFrame:
    """Compute exact percentiles of each department's finite salaries."""
    salaries = with_department(records).filter(is_finite("salary"))
    bands = exact_percentiles(salaries, ["department"], "salary", percentiles)
    return bands.withColumnRenamed("group_size", "employee_count")


def department_salary_percentiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = BAND_PERCENTS
) -> DataFrame:
    """Compute exact salary percentiles per department, for setting pay bands."""
    return compute_pay_bands(read_clean_employees(spark, data_dir), percentiles)


def approx_salary_percentiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = LOCATION_PERCENTS
) -> DataFrame:
    """Estimate salary percentiles per location in one pass, within 0.1% relative rank error."""
    salaries = read_clean_employees(spark, data_dir).select(location(), "salary")
    return approx_percentiles(salaries, ["location"], "salary", percentiles).select(
        "location",
        "percentile",
        F.col("group_size").alias("employee_count"),
        F.col("estimate").alias("salary_estimate"),
    )


def find_pay_outliers(
    records: DataFrame, tolerance: float, min_peers: int
) -> DataFrame:
    """Return records whose relative salary deviation from the peer median exceeds `tolerance`.

    Peers are grouped by `department` and `level_text`. Groups smaller than `min_peers` or with a
    non-positive median are skipped.
    """
    peer_keys = ["department", "level_text"]
    salaries = (
        records.select(
            "id", department(), metadata_value("level").alias("level_text"), "salary"
        )
        .dropna(subset=peer_keys)
        .filter(is_finite("salary"))
    )
    salary = F.col("salary")
    median = F.col("peer_median")
    medians = (
        exact_percentiles(salaries, peer_keys, "salary", [50])
        .withColumnsRenamed({"group_size": "peer_count", "p50": "peer_median"})
        .filter((F.col("peer_count") >= min_peers) & (median > 0))
    )
    is_above = salary > median * (1 + tolerance)
    is_below = salary < median * (1 - tolerance)
    return (
        join_summary(salaries, medians, peer_keys)
        .filter(is_above | is_below)
        .withColumn("direction", F.when(is_above, "above").otherwise("below"))
    )


def peer_pay_outliers(
    spark: SparkSession, data_dir: str, tolerance: float = 0.25, min_peers: int = 5
) -> DataFrame:
    """Find salary outliers among employees with the same department and level."""
    return find_pay_outliers(
        read_clean_employees(spark, data_dir), tolerance, min_peers
    )
