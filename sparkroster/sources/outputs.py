"""Read and write named datasets in an output directory, in any supported file format."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkroster.sources.storage import join_path, new_temp_path
from sparkroster.sources.versioned import MergeFn, VersionedTable, keep_all

Result = TypeVar("Result")

# Reader and writer options per format. By default, JSON truncates timestamps to milliseconds.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "avro": {},
}


class UnsupportedFormatError(ValueError):
    """Raised when a file format is unknown or its module is not installed on the cluster."""


def supports_format(spark: SparkSession, file_format: str) -> bool:
    """Return whether the cluster can write the format. Avro requires a separate Spark module."""
    if file_format != "avro":
        return file_format in FORMAT_OPTIONS
    try:
        spark.read.format("avro").schema("id bigint").load([])
    except AnalysisException:
        return False
    return True


@contextmanager
def start_together(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> Iterator[dict[str, Future[Result]]]:
    """Submit independent Spark actions concurrently to improve cluster utilization.

    Yields their futures by name and waits for all of them to finish on exit.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run actions concurrently to completion, then return the results or raise the first error."""
    with start_together(spark, tasks) as futures:
        return {name: future.result() for name, future in futures.items()}


@dataclass(frozen=True)
class OutputFolder:
    """A directory of datasets named NAME.FORMAT. Writes overwrite the existing dataset."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if not supports_format(self.spark, self.file_format):
            raise UnsupportedFormatError(
                f"cannot write {self.file_format!r}: choose one of {', '.join(FORMAT_OPTIONS)}; "
                "avro needs the spark-avro package on the cluster"
            )

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None, file_format: str = "parquet"
    ) -> "OutputFolder":
        """Create an instance for `path`, defaulting to a new directory in shared storage."""
        return cls(spark, path or new_temp_path(spark, "output"), file_format)

    def path_of(self, name: str) -> str:
        """Return the path of the named dataset."""
        return join_path(self.path, f"{name}.{self.file_format}")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the named dataset."""
        options = FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.path_of(name), self.file_format, schema, **options
        )

    def write(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write `df` as the named dataset and read it back."""
        options = FORMAT_OPTIONS[self.file_format]
        df.write.save(
            self.path_of(name), self.file_format, "overwrite", partition_by, **options
        )
        return self.read(name, df.schema)

    def write_all(self, datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write datasets concurrently and return the stored copies by name."""
        write_tasks = {
            name: partial(self.write, name, df) for name, df in datasets.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def table(
        self, name: str, schema: StructType | str, merge_fn: MergeFn = keep_all
    ) -> VersionedTable:
        """Return a handle to the named versioned table, which need not exist yet."""
        return VersionedTable(self.spark, join_path(self.path, name), schema, merge_fn)


def publish(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Write `df` as NAME.parquet in `output_dir` and read it back."""
    return OutputFolder.at(df.sparkSession, output_dir).write(name, df)
