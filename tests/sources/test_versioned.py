"""Tests for VersionedTable, including interrupted and retried writes."""

import pytest
from pyspark.sql import functions as F

from sparkroster.sources.storage import create_small_df
from sparkroster.sources.versioned import VersionedTable
from tests.support.compare import assert_rows_equal

SCHEMA = "key string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return VersionedTable(
        spark, str(tmp_path), SCHEMA, sum_by_key, max_parts=3, retained_steps=2
    )


def amount(spark, value):
    return create_small_df(spark, [("a", value)], SCHEMA)


def test_new_table_is_empty(table):
    assert table.next_version() == 0
    assert_rows_equal(table.read(), [])


def test_directory_count_stays_bounded_across_merges(spark, table, tmp_path):
    for version in range(14):
        table.merge(version, amount(spark, 10**version))
        assert len(list(tmp_path.iterdir())) <= 5
    assert_rows_equal(table.read(), [("a", int("1" * 14))])
    assert_rows_equal(table.read(before=12), [("a", int("1" * 12))])


def test_small_merges_do_not_rewrite_large_part(spark, table):
    table.replace(
        0, spark.range(20_000).selectExpr("string(id) AS key", "id AS amount")
    )
    large_files = set(table.read().inputFiles())
    for version in range(1, 8):
        table.merge(version, amount(spark, 1))
    assert large_files < set(table.read().inputFiles())
    assert_rows_equal(table.read().filter("key IN ('a', '5')"), [("a", 7), ("5", 5)])


def test_superseded_paths_from_previous_run_are_listed_but_not_deleted(
    spark, table, tmp_path
):
    previous_run_path = str(tmp_path / "steps-0000000000-0000000000")
    amount(spark, 1).write.parquet(previous_run_path)
    for version in range(1, 6):
        table.replace(version, amount(spark, version))
    assert previous_run_path in table.superseded_paths()


def test_only_latest_version_can_be_retried(spark, table):
    for version, value in [(0, 1), (1, 10), (1, 10)]:
        table.merge(version, amount(spark, value))
    assert_rows_equal(table.read(), [("a", 11)])
    with pytest.raises(ValueError, match="already past"):
        table.merge(0, amount(spark, 1))


def test_version_without_success_marker_is_ignored(spark, table, tmp_path):
    table.merge(0, amount(spark, 1))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    uncommitted_path = str(tmp_path / "steps-0000000001-0000000001")
    amount(spark, 5).write.options(**no_marker_options).parquet(uncommitted_path)
    assert_rows_equal(table.read(), [("a", 1)])
    table.merge(table.next_version(), amount(spark, 10))
    assert_rows_equal(table.read(), [("a", 11)])
