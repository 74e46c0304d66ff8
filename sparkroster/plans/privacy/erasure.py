"""Erase employees deleted in the change feed from every table that references them."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.numbers import sum_or_zero
from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import StoredLookup
from sparkroster.plans.changes.feed import (
    CHANGE_ORDER,
    is_delete,
    last_changes,
    filter_valid_changes,
)
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.storage import is_same_path, materialize_with_metrics, release
from sparkroster.sources.tables import read_table

PERSON_COLUMNS = {
    "employees": ("id",),
    "employee_extract": ("id",),
    "employee_changes": ("id",),
    "login_events": ("employee_id",),
    "mentor_links": ("mentee_id", "mentor_id"),
}


class IncompleteErasureError(RuntimeError):
    """Raised when an output table still references an id that should have been erased."""


def get_deleted_ids(changes: DataFrame) -> DataFrame:
    """Return each `id` whose latest valid change is a delete."""
    latest = last_changes(
        filter_valid_changes(changes).select("id", "change_type", *CHANGE_ORDER)
    )
    return latest.filter(is_delete()).select("id")


def erase_people(
    tables: Mapping[str, DataFrame],
    ids: DataFrame,
    folder: OutputFolder,
    person_columns: Mapping[str, Sequence[str]] = PERSON_COLUMNS,
) -> DataFrame:
    """Write each table without the rows that reference any of `ids` in a person column.

    All other rows are preserved, including duplicates and null ids. Existing outputs are
    overwritten, so an interrupted run can safely be retried. The outputs are read back and checked
    for remaining ids before a report with one row per table is returned.
    """
    erased_ids = StoredLookup.of(ids.select("id").dropna().distinct())
    flagged_inputs = {
        name: _flag_rows_for_erasure(df, person_columns[name], erased_ids)
        for name, df in tables.items()
    }
    stored = folder.write_all(
        {
            name: flagged_inputs[name]
            .filter("NOT _is_hit")
            .select(tables[name].columns)
            for name in tables
        }
    )
    flagged_outputs = {
        name: _flag_rows_for_erasure(df, person_columns[name], erased_ids)
        for name, df in stored.items()
    }
    stats_before = _compute_erasure_stats(flagged_inputs).toDF(
        "table_name", "rows_before", "rows_removed", "_", "people_erased"
    )
    stats_after = _compute_erasure_stats(flagged_outputs).toDF(
        "table_name", "rows_after", "traces", "people_after", "_"
    )
    report, metrics = materialize_with_metrics(
        stats_before.drop("_").join(stats_after.drop("_"), "table_name"),
        "erasure-report",
        unclean=F.collect_list(F.when(F.col("traces") > 0, F.col("table_name"))),
    )
    release(erased_ids.rows)
    if metrics["unclean"]:
        raise IncompleteErasureError(
            f"erased ids remain in {', '.join(sorted(metrics['unclean']))}"
        )
    return report.drop("traces")


def _flag_rows_for_erasure(
    df: DataFrame, columns: Sequence[str], erased_ids: StoredLookup
) -> DataFrame:
    """Add `_people` (the row's person references) and `_is_hit` (whether any is to be erased)."""
    flagged, person_refs = df, []
    for column in columns:
        flag_col = f"_erases_{column}"
        flags = erased_ids.rows.select(
            F.col("id").alias(column), F.lit(True).alias(flag_col)
        )
        flagged = replace(erased_ids, rows=flags).join(
            flagged, [column], "left", census=df
        )
        person_refs.append(
            F.struct(
                F.col(column).alias("id"), F.isnotnull(flag_col).alias("is_erased")
            )
        )
    return flagged.withColumn("_people", F.array(*person_refs)).withColumn(
        "_is_hit", F.array_contains("_people.is_erased", True)
    )


def _compute_erasure_stats(flagged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name and its counts of rows, flagged rows, people and erased people."""
    is_first_ref = F.col("place") == 0
    return union_all(
        df.select("_is_hit", F.posexplode("_people").alias("place", "person"))
        .groupBy("person.id", "person.is_erased")
        .agg(
            F.count_if(is_first_ref).alias("rows"),
            F.count_if(is_first_ref & F.col("_is_hit")).alias("rows_hit"),
        )
        .agg(
            F.lit(name).alias("table_name"),
            sum_or_zero("rows").alias("rows"),
            sum_or_zero("rows_hit").alias("rows_hit"),
            F.count("id").alias("people"),
            F.count_if("is_erased").alias("people_hit"),
        )
        for name, df in flagged_tables.items()
    )


def erase_deleted_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables without rows referencing deleted employees, and report what was removed."""
    folder = OutputFolder.at(spark, output_dir)
    if is_same_path(spark, folder.path, data_dir):
        raise ValueError(
            "the erased tables would overwrite their sources: name another folder"
        )
    tables = {name: read_table(spark, data_dir, name) for name in PERSON_COLUMNS}
    return erase_people(tables, get_deleted_ids(tables["employee_changes"]), folder)
