"""Temporary storage that is shared by all executors and survives executor loss.

Intermediate tables are written to `<spark.checkpoint.dir>/sparkroster/<application id>/`.
Iterative jobs `release` the iterations they no longer need. Results are lazy and still read the
final iterations, so clean up the remaining files only after the application has ended. A local
session without this setting uses a temporary directory that is deleted on process exit.
"""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_owned_dirs: set[str] = set()
_temp_tables: ContextVar[list[DataFrame]] = ContextVar("scratch")


def join_path(base_path: str, *parts: str) -> str:
    """Join path parts with slashes, which works for both local paths and storage URIs."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless the session is local."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.conf.get("spark.master").startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


@functools.cache
def _local_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="sparkroster-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage."""
    name = f"{label}-{uuid.uuid4().hex}"
    return join_path(
        get_checkpoint_dir(spark), "sparkroster", spark.conf.get("spark.app.id"), name
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, freezes nondeterministic
    values, and gives the planner an actual size instead of an estimate.
    """
    path = new_temp_path(rows.sparkSession, label)
    write_owned_dir(rows, path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _temp_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_columns), label),
        observation.get,
    )


def is_materialized(df: DataFrame) -> bool:
    """Return whether this DataFrame instance came from `materialize` and has not been released."""
    return df in _materialized_paths


def get_materialized_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by `materialize`."""
    return get_dir_size(df.sparkSession, _materialized_paths[df])


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`, ignoring any others."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            remove_owned_dir(df.sparkSession, path)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """On exit, release every DataFrame that this thread materialized inside the block."""
    token = _temp_tables.set([])
    try:
        yield
    finally:
        temp_dfs = _temp_tables.get()
        _temp_tables.reset(token)
        release(*temp_dfs)


def write_owned_dir(rows: DataFrame, path: str) -> None:
    """Write `rows` as Parquet with a _SUCCESS marker and track `path` as owned by this process."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, mode="overwrite")
    _owned_dirs.add(path)


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete the directory only if this process wrote it."""
    if path in _owned_dirs:
        _owned_dirs.discard(path)
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on the file system it refers to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (_resolve_hadoop_path(spark, path) for path in (first, second))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for `path`, since PySpark has no file system API."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
