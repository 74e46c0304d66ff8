"""Tests for the side outputs that jobs write in addition to their main result."""

import json

from sparkroster.plans.journals.entries import journal_load
from sparkroster.plans.quality.validation import (
    data_quality_report,
    validate_and_quarantine,
)
from sparkroster.sources.journal import read_journal_lines
from sparkroster.sources.outputs import OutputFolder
from tests.support.compare import assert_rows_equal
from tests.support.rows import NAN, make_employee, create_dataframe, write_data_folder


def test_journal_load_handles_duplicate_keys_and_preserves_malformed_lines(
    spark, tmp_path
):
    json_prefix = (
        '{"timestamp": "2026-01-01T00:00:00", "operation": "read", "status": "success"'
    )
    raw_lines = [
        json_prefix + ', "x": 1, "x": 2}',
        json_prefix + ', "details": {"records": 5, "deep": [{"x": 1, "x": 2}]}}',
        json_prefix,
    ]
    rows = [
        {"run_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines, 1)
    ]
    folder = OutputFolder(spark.newSession(), str(tmp_path / "out"))
    journal_load(
        folder.spark, write_data_folder(tmp_path, journal_lines=rows), folder.path
    )
    assert_rows_equal(
        folder.read("journal").selectExpr(
            "line_no", "boolean(is_entry)", "details", "line_text"
        ),
        [
            (1, True, None, None),
            (2, True, '{"deep":[{"x":2}],"records":5}', None),
            (3, False, None, json_prefix),
        ],
    )


def test_quality_report_is_logged_to_journal(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, employees=[make_employee(1), make_employee(2, age=None)]
    )
    data_quality_report(spark, data_dir, str(tmp_path / "out"))
    [line] = read_journal_lines(spark, str(tmp_path / "out")).collect()
    entry = json.loads(line.line_text)
    assert (entry["operation"], entry["status"]) == ("data_quality_checks", "success")
    assert entry["details"] == {
        "original_count": 2,
        "cleaned_count": 1,
        "removed_count": 1,
        "null_percentages": {"id": 0, "name": 0, "age": 0.5, "salary": 0},
    }


def test_validate_and_quarantine_preserves_records_and_is_idempotent(spark, tmp_path):
    valid_rows = [make_employee(1), make_employee(1)]
    invalid_rows = [make_employee(2, salary=NAN), make_employee(None)]
    data_dir = write_data_folder(tmp_path, employees=valid_rows + invalid_rows)
    folder = OutputFolder(spark, str(tmp_path / "out"))
    for _ in range(2):
        validate_and_quarantine(spark, data_dir, folder.path)
    assert_rows_equal(folder.read("clean"), create_dataframe(spark, valid_rows))
    assert_rows_equal(
        folder.read("quarantine").drop("reasons"), create_dataframe(spark, invalid_rows)
    )
