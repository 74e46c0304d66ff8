"""Department statistics maintained incrementally from the change feed."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import department
from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import StoredLookup, join_null_safe
from sparkroster.operators.shelves import (
    sort_by_bucket,
    filter_by_buckets,
    collect_buckets,
    with_bucket,
)
from sparkroster.plans.changes.feed import (
    CHANGE_ORDER,
    is_delete,
    last_changes,
    filter_valid_changes,
)
from sparkroster.plans.changes.merge import to_baseline_rows
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.storage import (
    materialize,
    materialize_with_metrics,
    scratch_tables,
    get_materialized_bytes,
)
from sparkroster.sources.tables import read_clean_employees, read_table
from sparkroster.sources.versioned import VersionedTable

_LEDGER_SCHEMA = (
    "id bigint, changed_at timestamp, change_id bigint, department string, salary float, "
    "heads bigint, shelf int"
)
_SALARIES_SCHEMA = "department string, salary float, heads bigint, shelf int"
_TOTALS_SCHEMA = (
    "department string, employee_count bigint, total_salary double, "
    "max_salary float, min_salary float"
)


@dataclass(frozen=True)
class DepartmentStatistics:
    """Persisted salary statistics per department, backed by a narrow per-employee ledger.

    A batch adds each new record with `heads` = 1 and retracts the records it replaces with negative
    `heads`; a delete is a tombstone with a null salary. These deltas are enough to update counts
    and sums. Min and max are not invertible, so a department whose min or max is retracted is
    recomputed from `salaries`, which holds the headcount per department and salary. The ledger is
    bucketed by id and `salaries` by department, so a small batch scans little of either.
    """

    ledger: VersionedTable
    salaries: VersionedTable
    totals: VersionedTable

    @classmethod
    def at(cls, folder: OutputFolder) -> "DepartmentStatistics":
        """Open the statistics tables in an output folder."""
        return cls(
            folder.table("salary_ledger", _LEDGER_SCHEMA, _net_and_sort_by_bucket),
            folder.table(
                "department_salaries", _SALARIES_SCHEMA, _net_and_sort_by_bucket
            ),
            folder.table("department_totals", _TOTALS_SCHEMA),
        )

    def start(self, records: DataFrame) -> None:
        """Initialize the statistics from the clean `records` as batch 0, if not yet initialized."""
        if self.totals.next_version() == 0:
            self.ledger.replace(
                0, sort_by_bucket(_to_ledger_entries(to_baseline_rows(records)))
            )
            self.salaries.merge(0, _select_salary_counts(self.ledger.read()))
            self.totals.replace(0, _aggregate_department_totals(self.salaries.read()))

    @scratch_tables()
    def apply(self, changes: DataFrame) -> None:
        """Apply the next batch idempotently: previously applied changes have no effect.

        The totals are written last and determine the batch number, so an interrupted batch is
        retried from the same ledger version.
        """
        batch_no = self.totals.next_version()
        if batch_no == 0:
            raise RuntimeError("call start before applying changes")
        deltas_df = _compute_ledger_deltas(
            changes, self.ledger.read_unfolded(before=batch_no)
        )
        self.ledger.merge(batch_no, deltas_df)
        self.salaries.merge(batch_no, _select_salary_counts(deltas_df))

        adjusted_df = with_bucket(
            _apply_deltas(self.totals.read(), deltas_df), "department"
        )
        stale_bucket = F.when(F.col("lost_extreme"), F.col("shelf"))
        adjusted_df, metrics = materialize_with_metrics(
            adjusted_df.withColumn("shelf", stale_bucket),
            "totals",
            shelves=collect_buckets(),
        )
        totals_df = adjusted_df.filter("NOT lost_extreme").drop("lost_extreme", "shelf")
        if metrics["shelves"]:
            candidates_df = filter_by_buckets(
                self.salaries.read_unfolded(), metrics["shelves"]
            )
            salary_counts_df = join_null_safe(
                candidates_df,
                adjusted_df.filter("lost_extreme"),
                ["department"],
                "left_semi",
            )
            totals_df = totals_df.unionByName(
                _aggregate_department_totals(_net_headcounts(salary_counts_df))
            )
        self.totals.replace(batch_no, totals_df)

    def read(self) -> DataFrame:
        """Return the current statistics, with one row per non-empty department."""
        avg_salary = (F.col("total_salary") / F.col("employee_count")).alias(
            "avg_salary"
        )
        return self.totals.read().select(
            "department", "employee_count", avg_salary, "max_salary", "min_salary"
        )


def _to_ledger_entries(changes: DataFrame) -> DataFrame:
    salary = F.when(~is_delete(), F.col("salary")).alias("salary")
    headcount = F.lit(1).cast("bigint").alias("heads")
    return with_bucket(
        changes.select("id", *CHANGE_ORDER, department(), salary, headcount), "id"
    )


def _compute_ledger_deltas(changes: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Materialize each id's latest change, if newer than its ledger entry, plus any retraction."""
    latest_df, metrics = materialize_with_metrics(
        last_changes(_to_ledger_entries(filter_valid_changes(changes))),
        "changes",
        shelves=collect_buckets(),
    )
    change_lookup = StoredLookup(latest_df, get_materialized_bytes(latest_df))
    affected_df = change_lookup.join(
        filter_by_buckets(ledger_df, metrics["shelves"]), ["id"], "left_semi"
    )
    order_key = F.struct(*CHANGE_ORDER)
    incoming_df = latest_df.select("id", order_key.alias("incoming"))
    existing_df = materialize(
        join_null_safe(_net_headcounts(affected_df), incoming_df, ["id"]), "standing"
    )

    is_superseded = F.isnull("change_id") | (order_key < F.col("incoming"))
    additions_df = latest_df.join(existing_df.filter(~is_superseded), "id", "left_anti")
    retractions_df = (
        existing_df.filter(is_superseded)
        .drop("incoming")
        .withColumn("heads", -F.col("heads"))
    )
    return materialize(additions_df.unionByName(retractions_df), "bookings")


def _net_headcounts(bookings: DataFrame) -> DataFrame:
    """Sum `heads` grouped by all other columns, and drop groups that net to zero."""
    group_cols = [column for column in bookings.columns if column != "heads"]
    return (
        bookings.groupBy(*group_cols)
        .agg(F.sum("heads").alias("heads"))
        .filter(F.col("heads") != 0)
    )


def _net_and_sort_by_bucket(bookings: DataFrame) -> DataFrame:
    return sort_by_bucket(_net_headcounts(bookings))


def _select_salary_counts(bookings: DataFrame) -> DataFrame:
    salaries_df = bookings.filter(F.isnotnull("salary"))
    return with_bucket(
        salaries_df.select("department", "salary", "heads"), "department"
    )


def _aggregate_department_totals(salary_counts_df: DataFrame) -> DataFrame:
    return salary_counts_df.groupBy("department").agg(
        F.sum("heads").alias("employee_count"),
        F.sum(F.col("heads") * F.col("salary").cast("double")).alias("total_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )


def _apply_deltas(totals_df: DataFrame, bookings: DataFrame) -> DataFrame:
    """Apply ledger deltas to the totals; `lost_extreme` flags a possibly stale min or max."""
    headcount = F.col("heads")
    salary = F.col("salary")
    deltas_df = _net_headcounts(_select_salary_counts(bookings)).select(
        "department",
        headcount.alias("employee_count"),
        (headcount * salary.cast("double")).alias("total_salary"),
        F.when(headcount > 0, salary).alias("max_salary"),
        F.when(headcount > 0, salary).alias("min_salary"),
        F.when(headcount < 0, salary).alias("lost_salary"),
    )
    max_salary = F.max("max_salary")
    min_salary = F.min("min_salary")
    needs_recompute = (F.max("lost_salary") >= max_salary) | (
        F.min("lost_salary") <= min_salary
    )
    return (
        union_all([totals_df, deltas_df])
        .groupBy("department")
        .agg(
            F.sum("employee_count").alias("employee_count"),
            F.sum("total_salary").alias("total_salary"),
            max_salary.alias("max_salary"),
            min_salary.alias("min_salary"),
            F.coalesce(needs_recompute, F.lit(False)).alias("lost_extreme"),
        )
    )


def split_change_batches(changes: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split a backlog of changes into at most `batches` consecutive ranges of `change_id`."""
    if batches < 1:
        raise ValueError("a backlog needs at least one batch")
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return
    range_size = (max_id - min_id) // batches + 1
    for start in range(min_id, max_id + 1, range_size):
        yield changes.filter(
            F.col("change_id").between(start, min(start + range_size - 1, max_id))
        )


def incremental_department_aggregations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally update the stored department statistics from the change feed."""
    statistics = DepartmentStatistics.at(OutputFolder.at(spark, output_dir))
    statistics.start(read_clean_employees(spark, data_dir))
    for batch_df in split_change_batches(
        read_table(spark, data_dir, "employee_changes"), batches
    ):
        statistics.apply(batch_df)
    return statistics.read()
