"""Tests for intermediate storage, which must use a shared directory on a cluster."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sparkroster.sources.storage import (
    glob_paths,
    materialize,
    materialize_with_metrics,
    release,
    scratch_tables,
    get_checkpoint_dir,
)


def make_stub_session(settings):
    """Return a stub SparkSession, since tests cannot start a real cluster."""
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(5), "numbers", total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    settings = {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///checkpoints"}
    assert get_checkpoint_dir(make_stub_session(settings)) == "hdfs:///checkpoints"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session({"spark.master": "yarn"}))


def test_checkpoint_dir_is_optional_in_local_mode():
    assert get_checkpoint_dir(make_stub_session({"spark.master": "local[2]"}))


def test_local_checkpoint_dir_is_deleted_on_process_exit(pytestconfig):
    script = "from sparkroster.sources import storage; print(storage._local_folder())"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=pytestconfig.rootpath
    )
    assert not Path(stdout.decode().strip()).exists()


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(source_df, "copy")
    materialized_file = materialized_df.inputFiles()[0]
    release(source_df, materialized_df, materialized_df)
    assert (source_df.count(), glob_paths(spark, materialized_file)) == (3, [])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    retained_df = materialize(spark.range(3), "lasting")
    with scratch_tables():
        scratch_file = materialize(retained_df, "scratch").inputFiles()[0]
    assert (retained_df.count(), glob_paths(spark, scratch_file)) == (3, [])
