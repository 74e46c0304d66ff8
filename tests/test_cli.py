"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from sparkroster import cli
from sparkroster.catalog import get_all_jobs
from sparkroster.sources.outputs import OutputFolder
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_employee, write_data_folder


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_batch_reads_generated_parquet_and_writes_json(run, tmp_path):
    report = run("generate", "--size", 40, "--output", tmp_path)
    assert "40 records" in report
    assert "satisfaction_score: float" in report
    assert report.count("User_") == 5

    input_path = tmp_path / "employees.parquet"
    output_dir = tmp_path / "output"
    paths = run(
        "batch", "--input", input_path, "--output", output_dir, "--format", "json"
    ).split()
    assert len(paths) == 8
    assert sorted(paths) == sorted(map(str, output_dir.glob("*.json")))


def test_job_parameters_are_exposed_as_cli_options(spark, run, tmp_path):
    rows = [
        make_employee(1, "Legal", salary=10),
        make_employee(2, "Legal", salary=30),
        make_employee(3),
    ]
    path_args = [
        "--data-dir",
        write_data_folder(tmp_path, employees=rows),
        "--output",
        tmp_path,
    ]
    run(
        "job",
        "department_salary_filter",
        *path_args,
        "--department",
        "Legal",
        "--salary-limit",
        20
    )
    output_df = OutputFolder(spark, str(tmp_path)).read("department_salary_filter")
    assert_rows_equal(output_df.select("id"), [(2,)])


def test_help_lists_all_jobs(run, capsys):
    with pytest.raises(SystemExit):
        run("job", "--help")
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
