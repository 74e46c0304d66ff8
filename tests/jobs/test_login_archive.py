"""Tests that each login is archived once in its date partition, regardless of batching."""

from datetime import date
from pathlib import Path

from sparkroster.plans.logins.archive import ARCHIVE, load_batch, summarize_archive
from sparkroster.sources.outputs import OutputFolder
from tests.support.compare import assert_rows_equal
from tests.support.rows import at, create_dataframe, make_login

MINUTES_PER_DAY = 24 * 60
FIRST_BATCH = [
    make_login(1, 7, 0),
    make_login(1, 7, 0),
    make_login(2, 7, MINUTES_PER_DAY),
    make_login(3, 8, 5, login_at=None),
]
LATE_LOGIN = make_login(4, None, MINUTES_PER_DAY - 1, received_at=at(days=3))
SECOND_BATCH = [
    FIRST_BATCH[0],
    FIRST_BATCH[3],
    LATE_LOGIN,
    make_login(5, 8, 3 * MINUTES_PER_DAY),
]
EXPECTED_SUMMARY = [
    (date(2026, 1, 1), 2, 1, at(days=0), at(days=3)),
    (date(2026, 1, 2), 1, 1, at(days=1), at(days=1)),
    (date(2026, 1, 4), 1, 1, at(days=3), at(days=3)),
    (None, 1, 1, at(minutes=5), at(minutes=5)),
]


def load(folder: OutputFolder, logins: list[dict]) -> set[Path]:
    load_batch(create_dataframe(folder.spark, logins, "login_events"), folder)
    return set(Path(folder.path).glob("*/*/part-*"))


def test_load_writes_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    files_before = load(folder, FIRST_BATCH)
    files_after = load(folder, SECOND_BATCH)
    assert files_before < files_after
    assert {file.parent.name for file in files_after - files_before} == {
        "login_date=2026-01-01",
        "login_date=2026-01-04",
    }
    assert load(folder, FIRST_BATCH + SECOND_BATCH) == files_after
    assert_rows_equal(summarize_archive(folder), EXPECTED_SUMMARY)
    assert_rows_equal(
        ARCHIVE.read(folder).filter("login_date = '2026-01-01'").drop("login_date"),
        create_dataframe(spark, [FIRST_BATCH[0], LATE_LOGIN], "login_events"),
    )


def test_rerun_completes_partially_written_batch(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    load(folder, [FIRST_BATCH[2], LATE_LOGIN])
    load(folder, FIRST_BATCH + SECOND_BATCH)
    assert_rows_equal(summarize_archive(folder), EXPECTED_SUMMARY)
