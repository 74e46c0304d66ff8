"""Tests for exactly-once stream processing across micro-batches, restarts and replays."""

import os
import time

import pytest

from sparkroster.catalog import get_reference_sql
from sparkroster.functions.times import SECONDS_PER_DAY
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.storage import create_small_df
from sparkroster.sources.tables import read_table, stream_table
from sparkroster.sources.versioned import VersionedTable
from sparkroster.streaming import employees, logins
from sparkroster.streaming.repeats import SeenIds
from sparkroster.streaming.runtime import StreamOutput, await_all
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.rows import (
    add_table_file,
    at,
    delete,
    make_employee,
    create_dataframe,
    make_login,
    upsert,
)

STREAMED_TABLES = {
    employees.stream_employee_intake: "employees",
    employees.stream_department_aggregations: "employees",
    employees.stream_change_upsert: "employee_changes",
    logins.stream_hourly_logins: "login_events",
    logins.stream_login_sessions: "login_events",
    logins.stream_inactive_login_alerts: "login_events",
}


def test_written_but_uncommitted_batch_is_counted_once(
    shuffling_spark, awkward_dir, tmp_path, monkeypatch
):
    original_merge = VersionedTable.merge

    def merge_then_fail(table, version, df):
        original_merge(table, version, df)
        if version == 1:
            raise OSError("stopped after storing")

    def run_stream():
        return logins.stream_hourly_logins(
            shuffling_spark, awkward_dir, str(tmp_path), 1
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after storing"
    ):
        patch.setattr(VersionedTable, "merge", merge_then_fail)
        run_stream()
    assert_matches_sql(
        run_stream(), get_reference_sql(logins.stream_hourly_logins), awkward_dir
    )


def test_each_login_batch_is_read_once_per_query(spark, tmp_path):
    add_table_file(tmp_path, "employees", [make_employee(7)])
    for ids in (range(5), range(3, 8)):
        add_table_file(
            tmp_path, "login_events", [make_login(id, 8, minute=id) for id in ids]
        )
    output = StreamOutput.at(spark, str(tmp_path / "output"))
    events_df = stream_table(spark, str(tmp_path), "login_events", files_per_batch=1)
    queries = [
        *logins.start_hourly_logins(events_df, output),
        *logins.start_login_sessions(events_df, output),
        *logins.start_login_alerts(
            events_df, read_table(spark, str(tmp_path), "employees"), output
        ),
    ]
    await_all(queries)
    for query in queries:
        assert [progress.numInputRows for progress in query.recentProgress] == [5, 5]


def test_invalid_changes_are_quarantined_without_duplicates(spark, tmp_path):
    null_name_upsert = upsert(1, 1, 7, name=None)
    add_table_file(
        tmp_path,
        "employee_changes",
        [null_name_upsert, null_name_upsert, upsert(2, 1, 8)],
    )
    add_table_file(tmp_path, "employee_changes", [null_name_upsert, delete(3, 2, None)])
    folder = OutputFolder(spark, str(tmp_path / "output"))
    employees.stream_change_upsert(spark, str(tmp_path), folder.path, files_per_batch=1)
    rejected_df = (
        employees.live_rejected_changes(folder).read().select("change_id", "reasons")
    )
    assert_rows_equal(rejected_df, [(1, "null_name"), (3, "null_id")])


def test_late_login_merges_two_sessions(spark, tmp_path):
    def append_and_sessionize(*events):
        add_table_file(tmp_path, "login_events", events)
        return logins.stream_login_sessions(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    assert (
        append_and_sessionize(
            make_login(1, 7, minute=0), make_login(2, 7, minute=60)
        ).count()
        == 2
    )
    assert_rows_equal(
        append_and_sessionize(make_login(3, 7, minute=30)), [(7, at(), at(hours=1), 3)]
    )


def test_processing_time_trigger_updates_output_after_each_batch(spark, tmp_path):
    output = StreamOutput.at(
        spark, str(tmp_path / "output"), interval="100 milliseconds"
    )
    add_table_file(tmp_path, "employees", [make_employee(1)])
    employees_df = stream_table(spark, str(tmp_path), "employees")
    [query] = employees.start_department_statistics(employees_df, output)

    def await_employee_counts():
        query.processAllAvailable()
        return (
            employees.get_department_stats_table(output.folder)
            .read()
            .select("employee_count")
        )

    try:
        assert_rows_equal(await_employee_counts(), [(1,)])
        create_dataframe(spark, [make_employee(2)]).write.parquet(
            str(tmp_path / "employees.parquet"), "append"
        )
        assert_rows_equal(await_employee_counts(), [(2,)])
    finally:
        query.stop()


def test_deduplicates_ids_across_batches_at_every_bit_position(spark, tmp_path):
    seen_ids = SeenIds.at(OutputFolder(spark, str(tmp_path)), "seen", "id")
    ids = [*range(-70, 130), 2**63 - 1, -(2**63), 2**40, 2**40 + 64]
    emitted_ids = set()
    for batch_id, incoming_ids in enumerate([ids[::3] * 2, [], ids[::2], ids]):
        batch_df = create_small_df(spark, [(id,) for id in incoming_ids], "id bigint")
        new_ids = set(incoming_ids) - emitted_ids
        assert_rows_equal(
            seen_ids.take_in(batch_id, batch_df), [(id,) for id in new_ids]
        )
        emitted_ids |= new_ids
    assert seen_ids.table.read().count() == 9
