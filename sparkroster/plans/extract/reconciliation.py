"""Reconcile the flat export with the nested employee records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import StoredLookup
from sparkroster.operators.records import with_department
from sparkroster.sources.tables import read_table

COMPARED_COLUMNS = ("name", "age", "salary", "is_active", "department")
_ROW_COUNT_COLUMNS = ("employees_rows", "extract_rows")


def reconcile(employees: DataFrame, extract: DataFrame) -> DataFrame:
    """Return one row per id that is in only one table or whose set of values differs in a column.

    The sets are never collected: they differ if any value occurs on only one side. Ids whose
    record versions all occur on both sides are filtered out before the per-column comparison.
    """
    combined = union_all(
        with_department(table)
        .filter(F.isnotnull("id"))
        .select("id", *COMPARED_COLUMNS, F.lit(in_extract).alias("in_extract"))
        for table, in_extract in ((employees, False), (extract, True))
    )
    candidates = StoredLookup.of(_ids_with_unmatched_versions(combined))
    is_in_both = F.least(*_ROW_COUNT_COLUMNS) > 0
    mismatches = _find_mismatched_columns(
        candidates.join(combined, ["id"], "inner").filter(is_in_both)
    )
    status = (
        F.when(F.col("extract_rows") == 0, "only_employees")
        .when(F.col("employees_rows") == 0, "only_extract")
        .otherwise("different")
    )
    return union_all([candidates.rows.filter(~is_in_both), mismatches]).select(
        "id", status.alias("status"), *_ROW_COUNT_COLUMNS, "differing_columns"
    )


def _ids_with_unmatched_versions(combined: DataFrame) -> DataFrame:
    """Return the ids that have a record version on only one side, with row counts per side."""
    versions = combined.groupBy("id", *COMPARED_COLUMNS).agg(
        F.count_if(~F.col("in_extract")).alias("employees_rows"),
        F.count_if("in_extract").alias("extract_rows"),
    )
    return (
        versions.groupBy("id")
        .agg(
            *(F.sum(column).alias(column) for column in _ROW_COUNT_COLUMNS),
            F.bool_or(F.least(*_ROW_COUNT_COLUMNS) == 0).alias("is_suspect"),
        )
        .filter("is_suspect")
        .drop("is_suspect")
    )


def _find_mismatched_columns(combined: DataFrame) -> DataFrame:
    """Return one row per id that has a value on only one side, listing the mismatched columns."""
    keys = ["id", *_ROW_COUNT_COLUMNS]
    column_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in COMPARED_COLUMNS)
    )
    is_one_sided = F.min("in_extract") == F.max("in_extract")
    mismatched = [
        F.when(F.bool_or(F.col("compared") == name), name) for name in COMPARED_COLUMNS
    ]
    return (
        combined.groupingSets(
            [[*keys, name] for name in COMPARED_COLUMNS], *keys, *COMPARED_COLUMNS
        )
        .agg(column_name.alias("compared"), is_one_sided.alias("is_one_sided"))
        .filter("is_one_sided")
        .groupBy(*keys)
        .agg(F.concat_ws(",", *mismatched).alias("differing_columns"))
    )


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employees whose data differs between the flat export and the nested records."""
    employees = read_table(spark, data_dir, "employees")
    return reconcile(employees, read_table(spark, data_dir, "employee_extract"))
