"""Derive hires, departures, transfers and salary adjustments from the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkroster.functions.employee import department
from sparkroster.functions.numbers import sum_or_zero
from sparkroster.functions.times import utc_date
from sparkroster.operators.grouping import last_per_key, union_all
from sparkroster.operators.joins import join_summary
from sparkroster.operators.sequences import ordered_window
from sparkroster.plans.changes.feed import CHANGE_ORDER, is_upsert, filter_valid_changes
from sparkroster.plans.quality.duplicates import RECENCY_ORDER
from sparkroster.sources.storage import materialize
from sparkroster.sources.tables import read_clean_employees, read_table

# The change in department headcount for each movement type.
HEADCOUNT_DELTAS = {"joined": 1, "moved_in": 1, "departed": -1, "moved_out": -1}


def get_initial_state(records: DataFrame) -> DataFrame:
    """Return each id's baseline `department` and `salary` from its most recently seen record."""
    projected = records.select("id", *RECENCY_ORDER, department())
    latest = last_per_key(projected, ["id"], [*RECENCY_ORDER, "department"])
    return latest.select("id", "department", "salary")


def list_transitions(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct valid change with the department and salary `before` and `after` it.

    Each struct is null if the id had no record at that point.
    """
    after = F.when(is_upsert(), F.struct(department(), "salary")).alias("after")
    updates = filter_valid_changes(changes).select("id", *CHANGE_ORDER, after)
    changed_ids = updates.select("id").distinct()
    initial_state = get_initial_state(
        join_summary(records, changed_ids, ["id"], "left_semi")
    )
    baseline = initial_state.select(
        "id", F.struct("department", "salary").alias("after")
    )
    timeline = materialize(union_all([baseline, updates.distinct()]), "timeline")
    return (
        ordered_window(timeline, ["id"], CHANGE_ORDER)
        .with_nearby(lambda window: {"before": F.lag("after").over(window)}, behind=1)
        .result()
        .filter(F.isnotnull("change_id"))
    )


def _read_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "employee_changes")
    return list_transitions(read_clean_employees(spark, data_dir), changes)


def _is_transfer() -> Column:
    remains_employed = F.isnotnull("before") & F.isnotnull("after")
    return remains_employed & ~F.col("before.department").eqNullSafe(
        F.col("after.department")
    )


def _salary_change() -> Column:
    return F.col("after.salary").cast("double") - F.col("before.salary")


def count_transfers(transitions: DataFrame) -> DataFrame:
    """Compute the transfer count and average salary change per UTC month and department pair."""
    return (
        transitions.filter(_is_transfer())
        .groupBy(
            F.trunc(utc_date("changed_at"), "month").alias("month_start"),
            F.col("before.department").alias("from_department"),
            F.col("after.department").alias("to_department"),
        )
        .agg(
            F.count("*").alias("transfer_count"),
            F.avg(_salary_change()).alias("avg_salary_change"),
        )
    )


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly transfers between departments and their average salary change."""
    return count_transfers(_read_transitions(spark, data_dir))


def list_salary_adjustments(transitions: DataFrame, suspect_factor: float) -> DataFrame:
    """Return the changes that updated an existing employee's salary.

    `is_suspect` flags an increase or decrease by a factor of at least `suspect_factor`, which
    suggests a misplaced digit or a monthly amount entered instead of an annual one.
    """
    old = F.col("before.salary")
    new = F.col("after.salary")
    return transitions.filter(old != new).select(
        "change_id",
        "id",
        "changed_at",
        old.alias("previous_salary"),
        new.alias("salary"),
        F.try_divide(_salary_change(), F.abs(old)).alias("change_share"),
        (F.greatest(old, new) >= F.least(old, new) * float(suspect_factor)).alias(
            "is_suspect"
        ),
    )


def salary_adjustments(
    spark: SparkSession, data_dir: str, suspect_factor: float = 5
) -> DataFrame:
    """List every salary change in the feed and flag likely data entry errors."""
    return list_salary_adjustments(_read_transitions(spark, data_dir), suspect_factor)


def track_headcount(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute movements and closing headcount per department for every UTC date the feed spans.

    Records are deduplicated by id, so a day's rows sum to the company headcount. The running total
    is computed over daily counts, so the window size is bounded by the number of days.
    """

    def build_movement(
        side: str, other_side: str, one_sided_kind: str, transfer_kind: str
    ) -> Column:
        is_one_sided = F.isnotnull(side) & F.isnull(other_side)
        kind = F.when(_is_transfer(), transfer_kind).when(is_one_sided, one_sided_kind)
        return F.struct(F.col(f"{side}.department"), kind.alias("kind"))

    movement_pair = F.array(
        build_movement("after", "before", "joined", "moved_in"),
        build_movement("before", "after", "departed", "moved_out"),
    )
    movements = (
        list_transitions(records, changes)
        .select(utc_date("changed_at").alias("change_date"), F.inline(movement_pair))
        .filter(F.isnotnull("kind"))
    )
    # Treat baseline employees as joining on a null date, which sorts first.
    baseline = get_initial_state(records).select(
        "department", F.lit("joined").alias("kind")
    )
    net_change = sum(
        F.col(f"{kind}_count") * delta for kind, delta in HEADCOUNT_DELTAS.items()
    )
    running_window = Window.partitionBy("department").orderBy("change_date")
    counts = materialize(
        union_all([baseline, movements])
        .groupBy("department", "change_date")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
                for kind in HEADCOUNT_DELTAS
            )
        ),
        "movements",
    )
    day = utc_date("changed_at")
    days = (
        filter_valid_changes(changes).agg(F.sequence(F.min(day), F.max(day))).scalar()
    )
    date_spine = counts.select("department").distinct().withColumn("days", days)
    return (
        union_all(
            [
                counts,
                date_spine.select("department", F.explode("days").alias("change_date")),
            ]
        )
        .groupBy("department", "change_date")
        .agg(
            *(
                sum_or_zero(f"{kind}_count").alias(f"{kind}_count")
                for kind in HEADCOUNT_DELTAS
            )
        )
        .withColumn("closing_headcount", F.sum(net_change).over(running_window))
        .filter(F.isnotnull("change_date"))
    )


def daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily headcount per department, with hires, departures and transfers."""
    changes = read_table(spark, data_dir, "employee_changes")
    return track_headcount(read_clean_employees(spark, data_dir), changes)
