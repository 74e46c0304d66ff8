"""Streaming jobs for employee records and their change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkroster.functions.employee import department
from sparkroster.operators.grouping import union_all
from sparkroster.operators.records import (
    add_derived_columns,
    drop_invalid,
    flatten_metadata,
    select_invalid,
)
from sparkroster.plans.changes.feed import (
    each_once,
    filter_invalid_changes,
    last_changes,
    filter_valid_changes,
)
from sparkroster.plans.changes.merge import REJECTED_CHANGES_SCHEMA, get_current_records
from sparkroster.plans.workforce.departments import summarize_departments
from sparkroster.rules import CRITICAL_COLUMNS, DEFAULT_RULES, Rules
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.schemas import EMPLOYEE_CHANGES_SCHEMA
from sparkroster.sources.tables import FILES_PER_BATCH, stream_table
from sparkroster.sources.versioned import VersionedTable
from sparkroster.streaming.runtime import StreamOutput, await_all

_DEPARTMENT_STATS_SCHEMA = (
    "department string, employee_count bigint, avg_salary double, max_salary float, "
    "min_salary float, total_projects bigint, avg_satisfaction double"
)


def route_records(
    records_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Split records into enriched `accepted` and invalid `quarantine` DataFrames, keyed by name."""
    accepted_df = flatten_metadata(add_derived_columns(drop_invalid(records_df), rules))
    return {"accepted": accepted_df, "quarantine": select_invalid(records_df)}


def start_intake(
    records_df: DataFrame, output: StreamOutput, rules: Rules = DEFAULT_RULES
) -> list[StreamingQuery]:
    """Start queries that route raw records to `intake_accepted` or `intake_quarantine`."""
    routes = route_records(records_df, rules)
    return [output.append(f"intake_{name}", df) for name, df in routes.items()]


def stream_employee_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate and enrich employee records as their files arrive."""
    output = StreamOutput.at(spark, output_dir, interval)
    records_df = stream_table(spark, data_dir, "employees", files_per_batch)
    await_all(start_intake(records_df, output, rules))
    intake_df = union_all(
        output.folder.read(f"intake_{name}", df.schema).withColumn(
            "accepted", F.lit(name == "accepted")
        )
        for name, df in route_records(records_df).items()
    )
    return intake_df.select(
        *CRITICAL_COLUMNS, "accepted", "age_group", "salary_category", "dept"
    )


def get_department_stats_table(folder: OutputFolder) -> VersionedTable:
    """Return the table of department statistics as of the latest batch."""
    return folder.table("live_department_aggregations", _DEPARTMENT_STATS_SCHEMA)


def start_department_statistics(
    records_df: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Start writing all department statistics after each batch. State is one row per department."""
    stats_df = summarize_departments(drop_invalid(records_df))
    return [output.replace(get_department_stats_table(output.folder), stats_df)]


def stream_department_aggregations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain department statistics from a stream of employee records."""
    output = StreamOutput.at(spark, output_dir, interval)
    records_df = stream_table(spark, data_dir, "employees", files_per_batch)
    await_all(start_department_statistics(records_df, output))
    return get_department_stats_table(output.folder).read()


def live_employees(folder: OutputFolder) -> VersionedTable:
    """Return the table of the latest change per employee id.

    The table is the query's only state, so deletes are kept as tombstones.
    """
    return folder.table("live_employees", EMPLOYEE_CHANGES_SCHEMA, last_changes)


def live_rejected_changes(folder: OutputFolder) -> VersionedTable:
    """Return the table of deduplicated invalid changes with their rejection `reasons`."""
    return folder.table("live_rejected_changes", REJECTED_CHANGES_SCHEMA, each_once)


def start_change_upsert(
    changes_df: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Start upserting valid changes into `live_employees` and quarantining invalid ones."""
    return [
        output.merge(live_employees(output.folder), filter_valid_changes(changes_df)),
        output.merge(
            live_rejected_changes(output.folder), filter_invalid_changes(changes_df)
        ),
    ]


def stream_change_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain current employee records from a change stream with late and duplicate events."""
    output = StreamOutput.at(spark, output_dir, interval)
    changes_df = stream_table(spark, data_dir, "employee_changes", files_per_batch)
    await_all(start_change_upsert(changes_df, output))
    return get_current_records(live_employees(output.folder).read()).select(
        "id", "change_id", "changed_at", "name", "salary", "is_active", department()
    )
