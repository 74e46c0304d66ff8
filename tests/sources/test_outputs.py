"""Datasets round-trip through every supported output format."""

import pytest

from sparkroster.sources.outputs import (
    FORMAT_OPTIONS,
    OutputFolder,
    UnsupportedFormatError,
    run_concurrently,
    supports_format,
)
from sparkroster.sources.tables import read_table
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("file_format", [*FORMAT_OPTIONS, "spreadsheet"])
def test_format_round_trips_or_raises_if_unsupported(
    spark, awkward_dir, tmp_path, file_format
):
    employees_df = read_table(spark, awkward_dir, "employees")
    if supports_format(spark, file_format):
        assert_rows_equal(
            OutputFolder(spark, str(tmp_path), file_format).write("copy", employees_df),
            employees_df,
        )
        assert (tmp_path / f"copy.{file_format}").is_dir()
    else:
        assert file_format in ("avro", "spreadsheet")
        with pytest.raises(UnsupportedFormatError, match=file_format):
            OutputFolder(spark, str(tmp_path), file_format)


def test_write_overwrites_existing_dataset(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    folder.write("numbers", spark.range(5))
    assert_rows_equal(folder.write("numbers", spark.range(7, 8)), [(7,)])


def test_run_concurrently_raises_only_after_all_tasks_finish(spark):
    counts = []
    tasks = {
        "failing": lambda: 1 / 0,
        "slower": lambda: counts.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, tasks)
    assert counts == [3]
