"""Tests for the batch run's outputs, journal entries and failure handling."""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sparkroster.catalog import get_all_jobs, get_reference_sql
from sparkroster.operators.records import DERIVED_COLUMNS, with_department
from sparkroster.plans.batch.attempts import list_attempts
from sparkroster.plans.batch.generate import generate_and_run, generate_employee_table
from sparkroster.plans.batch.lineage import input_file_lineage
from sparkroster.plans.batch.run import run_batch
from sparkroster.plans.journals.runs import audit_runs
from sparkroster.plans.quality.conformance import MissingColumnsError
from sparkroster.sources.generator import generate_employees
from sparkroster.sources.journal import read_journal_lines
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.schemas import EMPLOYEE_COLUMNS
from sparkroster.sources.tables import read_table, table_path
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    create_duckdb_connection,
    collect_rows,
)
from tests.support.rows import add_table_file, make_employee

DATASETS = [
    "department_aggregations",
    "skill_statistics",
    "flattened_employee_data",
    "high_performers",
    "underperformers",
    "employee_with_mentor_flags",
    "hiring_trends",
    "login_patterns",
]


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory) -> OutputFolder:
    """Output folder of a completed batch run with rankings enabled."""
    folder = OutputFolder(spark, str(tmp_path_factory.mktemp("run")))
    run_batch(table_path(awkward_dir, "employees"), folder, with_rankings=True)
    return folder


def read_journal_entries(folder: OutputFolder) -> list[dict]:
    files = Path(folder.path, "processing_journal.jsonl").glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize("name", [*DATASETS, "department_rankings"])
def test_dataset_matches_reference_sql(finished, awkward_dir, name):
    reference_sql = get_reference_sql(get_all_jobs()[name])
    columns = create_duckdb_connection(awkward_dir).sql(reference_sql).columns
    assert_matches_sql(
        with_department(finished.read(name)).select(columns), reference_sql, awkward_dir
    )


def test_record_datasets_keep_all_columns(finished):
    record_columns = [*EMPLOYEE_COLUMNS, *DERIVED_COLUMNS]
    assert finished.read("high_performers").columns == record_columns
    assert finished.read("underperformers").columns == record_columns
    assert finished.read("employee_with_mentor_flags").columns == [
        *record_columns,
        "is_senior_employee",
    ]
    flattened_columns = {*record_columns, "dept", "level", "location"} - {"metadata"}
    assert set(finished.read("flattened_employee_data").columns) == flattened_columns


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("department_aggregations", ["department"], False),
        ("skill_statistics", ["skill_count"], True),
        ("hiring_trends", ["join_year", "join_month"], False),
        ("login_patterns", ["login_hour"], False),
    ],
)
def test_summaries_are_written_in_sorted_order(finished, name, columns, descending):
    sort_keys = collect_rows(
        pq.read_table(finished.path_of(name), columns=columns).drop_null()
    )
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_journal_has_one_entry_per_step_and_passes_audit(spark, finished):
    for entry in read_journal_entries(finished):
        assert {"timestamp", "operation", "status", "details"} <= entry.keys()
    audit_df = audit_runs(read_journal_lines(spark, finished.path)).drop("run_id")
    assert_rows_equal(audit_df, [(9, 0, "complete", True)])


def test_batch_never_counts_and_collects_only_for_senior_lookup(
    spark, sample_dir, tmp_path
):
    dataframe_class = type(spark.range(1))

    def spy_on(action):
        original = getattr(dataframe_class, action)
        return patch.object(
            dataframe_class, action, autospec=True, side_effect=original
        )

    with spy_on("count") as count_spy, spy_on("collect") as collect_spy:
        run_batch(
            table_path(sample_dir, "employees"), OutputFolder(spark, str(tmp_path))
        )
    assert (count_spy.call_count, collect_spy.call_count) == (0, 1)


def test_failed_run_logs_error_to_journal(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        run_batch(str(tmp_path / "absent"), folder)
    step_entry, run_entry = read_journal_entries(folder)
    assert (step_entry["operation"], run_entry["operation"]) == (
        "read_input_data",
        "whole_run",
    )
    assert "absent" in step_entry["details"]["error"]
    assert_rows_equal(
        list_attempts(folder), [(1, "failed", "read_input_data", None, None, None)]
    )


def test_aggregation_runtime_error_is_logged_under_aggregation_step(
    spark, sample_dir, tmp_path
):
    def failing_aggregate(df):
        return df.agg(F.raise_error(F.max("name")).cast("string").alias("department"))

    folder = OutputFolder(spark, str(tmp_path))
    with (
        patch("sparkroster.plans.batch.run.summarize_departments", failing_aggregate),
        pytest.raises(Exception, match="USER_RAISED_EXCEPTION"),
    ):
        run_batch(table_path(sample_dir, "employees"), folder)
    assert [
        (entry["operation"], entry["status"])
        for entry in read_journal_entries(folder)[3:]
    ] == [
        ("aggregations_and_grouping", "failed"),
        ("whole_run", "failed"),
    ]


def test_write_failure_is_logged_and_rerun_recovers(spark, tmp_path):
    original_write = OutputFolder.write

    def write_until_disk_full(folder, name, df):
        if name != "flattened_employee_data":
            return original_write(folder, name, df)
        original_write(folder, name, df.filter("id = 1"))
        raise OSError("no room left")

    add_table_file(
        tmp_path, "employees", [make_employee(1), make_employee(2), make_employee(None)]
    )
    input_path = table_path(tmp_path, "employees")
    folder = OutputFolder(spark, str(tmp_path / "out"))
    with (
        patch.object(OutputFolder, "write", write_until_disk_full),
        pytest.raises(OSError, match="no room"),
    ):
        run_batch(input_path, folder)
    assert sorted(run_batch(input_path, folder)) == sorted(DATASETS)
    assert_rows_equal(
        list_attempts(folder),
        [(1, "failed", "save_outputs", 3, 2, None), (2, "success", None, 3, 2, 2)],
    )


def test_missing_columns_raise_before_any_dataset_is_written(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(MissingColumnsError, match="salary"):
        run_batch(
            table_path(awkward_dir, "offices"), OutputFolder(spark, str(tmp_path))
        )
    assert not list(tmp_path.glob("*.parquet"))


def test_generated_table_matches_source_row_count(spark, sample_dir, tmp_path):
    row_count = read_table(spark, sample_dir, "employees").count()
    flattened_df = generate_employee_table(spark, sample_dir, str(tmp_path))
    assert (
        flattened_df.dropna(
            subset=["department", "level", "location", "zip_code"]
        ).count()
        == row_count
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "employees"),
        generate_employees(spark, row_count),
    )


def test_batch_accepts_all_generated_records(spark, sample_dir):
    row_count = read_table(spark, sample_dir, "employees").count()
    counts = dict(collect_rows(generate_and_run(spark, sample_dir)))
    assert sorted(counts) == sorted(DATASETS)
    assert (
        counts["flattened_employee_data"]
        == counts["employee_with_mentor_flags"]
        == row_count
    )
    assert (counts["department_aggregations"], counts["skill_statistics"]) == (4, 12)
    assert counts["underperformers"] == pytest.approx(
        0.394 * row_count, abs=3 * row_count**0.5
    )


def test_lineage_counts_all_rows_per_source_file(spark, tmp_path):
    add_table_file(
        tmp_path,
        "employees",
        [make_employee(5), make_employee(2, name=None)],
        "may+june 5%.parquet",
    )
    add_table_file(tmp_path, "employees", [make_employee(None)], "july.parquet")
    add_table_file(tmp_path, "employees", [], "august.parquet")
    lineage_df = input_file_lineage(
        spark, str(tmp_path), str(tmp_path / "out"), run_label="summer"
    )
    assert_rows_equal(
        lineage_df,
        [
            ("may+june 5%.parquet", 2, 1, 1, 2, 5, "summer"),
            ("july.parquet", 1, 0, 1, None, None, "summer"),
        ],
    )
    tagged_df = OutputFolder(spark, str(tmp_path / "out")).read("tagged_employees")
    row_lineage_df = tagged_df.select("id", "source_file", "run_label")
    assert_rows_equal(row_lineage_df, [(5, "may+june 5%.parquet", "summer")])
