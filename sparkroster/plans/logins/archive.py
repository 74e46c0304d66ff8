"""An append-only login archive, partitioned by date.

Duplicates of a login are identical, so they fall in the same partition. Each batch therefore reads
ids only from the partitions it affects and appends the missing logins. This makes loads idempotent,
even after a partial failure. Only one loader may run at a time.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sparkroster.functions.times import utc_date
from sparkroster.operators.grouping import union_all
from sparkroster.sources.outputs import OutputFolder, run_concurrently
from sparkroster.sources.schemas import TABLE_SCHEMAS
from sparkroster.sources.storage import (
    join_path,
    glob_paths,
    materialize_with_metrics,
    release,
)
from sparkroster.sources.tables import read_table


@dataclass(frozen=True)
class DailyDataset:
    """A login dataset partitioned by the `day` column, the UTC date of the `instant` column."""

    name: str
    day: str
    instant: str

    def read(self, folder: OutputFolder) -> DataFrame:
        """Read the stored logins with their date column, which supports partition pruning."""
        schema = StructType(
            [*TABLE_SCHEMAS["login_events"], StructField(self.day, DateType())]
        )
        paths = glob_paths(folder.spark, folder.path_of(self.name))
        return folder.spark.read.schema(schema).parquet(*paths)

    def days_where(self, condition: Column) -> Column:
        """Collect the distinct dates of matching logins, a set bounded by the number of days."""
        return F.collect_set(F.when(condition, utc_date(self.instant).cast("string")))

    def add(self, folder: OutputFolder, logins: DataFrame, days: list[str]) -> None:
        """Append logins not yet stored. `logins` must be deduplicated and fall within `days`."""
        path = folder.path_of(self.name)
        partition_paths = glob_paths(
            folder.spark, join_path(path, f"{self.day}={{{','.join(days)}}}")
        )
        if partition_paths:
            existing_ids = folder.spark.read.schema("login_id bigint").parquet(
                *partition_paths
            )
            logins = logins.join(existing_ids, "login_id", "left_anti")
        # Rebalancing writes one file for a small partition and splits a large one across tasks.
        rebalanced = logins.withColumn(self.day, utc_date(self.instant)).hint(
            "rebalance", self.day
        )
        rebalanced.write.parquet(path, mode="append", partitionBy=self.day)


ARCHIVE = DailyDataset("login_archive", "login_date", "login_at")
QUARANTINE = DailyDataset("login_quarantine", "received_date", "received_at")


def load_batch(logins: DataFrame, folder: OutputFolder) -> None:
    """Append new logins to their date partitions, quarantining those with a null `login_at`."""
    routes = {ARCHIVE: F.isnotnull("login_at"), QUARANTINE: F.isnull("login_at")}
    batch, days = materialize_with_metrics(
        logins.distinct(),
        "login-batch",
        **{
            dataset.name: dataset.days_where(condition)
            for dataset, condition in routes.items()
        },
    )
    writes = {
        dataset.name: partial(
            dataset.add, folder, batch.filter(condition), days[dataset.name]
        )
        for dataset, condition in routes.items()
        if days[dataset.name]
    }
    run_concurrently(folder.spark, writes)
    release(batch)


def split_login_batches(logins: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the logins by `received_at` into `num_batches` batches of roughly equal size."""
    if num_batches < 1:
        raise ValueError("the log needs at least one batch")
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    [cutoffs] = logins.agg(
        F.percentile_approx(F.unix_micros("received_at"), quantiles)
    ).first()
    batches, remaining = [], logins
    for cutoff in (cutoffs or [])[:-1]:
        is_within_cutoff = F.col("received_at") <= F.timestamp_micros(F.lit(cutoff))
        batches.append(remaining.filter(is_within_cutoff))
        remaining = logins.filter(~is_within_cutoff)
    return [*batches, remaining]


def summarize_archive(folder: OutputFolder) -> DataFrame:
    """Return one summary row per archived date, plus a null-date row for any quarantined logins."""
    return (
        union_all([ARCHIVE.read(folder), QUARANTINE.read(folder)])
        .groupBy("login_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("employee_id").alias("employee_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def login_archive_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Load login events in batches into a deduplicated, date-partitioned archive."""
    folder = OutputFolder.at(spark, output_dir)
    for batch in split_login_batches(
        read_table(spark, data_dir, "login_events"), batches
    ):
        load_batch(batch, folder)
    return summarize_archive(folder)
