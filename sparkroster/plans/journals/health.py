"""Monitor batch health across runs: step failures, step durations and data quality drift."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from sparkroster.functions.numbers import array_median
from sparkroster.functions.times import MICROS_PER_SECOND
from sparkroster.operators.sequences import ordered_window
from sparkroster.plans.journals.entries import (
    LINE_KEY,
    detail_count,
    error_text,
    is_success_of,
    parse_lines,
)
from sparkroster.sources.journal import FAILED, Step
from sparkroster.sources.storage import materialize
from sparkroster.sources.tables import read_table


def compute_step_metrics(lines: DataFrame) -> DataFrame:
    """Compute execution counts, failure counts and durations per operation.

    A step's duration is the time since the entry on the previous line. Each entry is keyed by both
    its own line number and the next, so one aggregation pairs adjacent entries and deduplicates
    lines without sorting any run.
    """
    micros = F.unix_micros("logged_at")
    is_current = F.col("lines_on") == 0
    elapsed_micros = F.max(F.when(is_current, micros)) - F.max(
        F.when(~is_current, micros)
    )
    steps = (
        parse_lines(lines)
        .filter("is_entry")
        .withColumn("lines_on", F.explode(F.lit([0, 1]).cast("array<bigint>")))
        .groupBy("run_id", F.col("line_no") + F.col("lines_on"))
        .agg(
            F.max(F.when(is_current, F.col("operation"))).alias("operation"),
            F.bool_or(is_current & (F.col("status") == FAILED)).alias("has_failed"),
            (elapsed_micros / MICROS_PER_SECOND).alias("seconds"),
        )
        .filter(F.isnotnull("operation"))
    )
    return steps.groupBy("operation").agg(
        F.count("*").alias("entry_count"),
        F.count_if("has_failed").alias("failed_count"),
        F.count("seconds").alias("timed_count"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def journal_step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each step of the batch run fails and how long it takes."""
    return compute_step_metrics(read_table(spark, data_dir, "journal_lines"))


def group_errors(lines: DataFrame) -> DataFrame:
    """Group failed steps by operation and error message, with numbers normalized to '#'.

    The final entry of a failed run is excluded because it only repeats the failed step's error.
    """
    pattern = F.regexp_replace(error_text(), "[0-9]+", "#")
    return (
        parse_lines(lines)
        .filter((F.col("status") == FAILED) & (F.col("operation") != Step.WHOLE_RUN))
        .select(
            *LINE_KEY, "feed", "logged_at", "operation", pattern.alias("error_pattern")
        )
        .distinct()
        .groupBy("operation", "error_pattern")
        .agg(
            F.count("*").alias("failure_count"),
            F.count_distinct("feed").alias("feed_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def journal_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors from failed runs by pattern to help prioritize fixes."""
    return group_errors(read_table(spark, data_dir, "journal_lines"))


def detect_quality_drift(
    lines: DataFrame, recent_runs: int, factor: float
) -> DataFrame:
    """Compare each quality check's record removal rate with its feed's trailing median.

    `is_drift` flags a rate greater than `factor` times that median.
    """

    def collect_recent_rates(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-recent_runs, -1)
        return {"recent": F.collect_list("removed_share").over(trailing_window)}

    original = detail_count("original_count")
    removed = detail_count("removed_count")
    checks = (
        parse_lines(lines)
        .filter(is_success_of(Step.QUALITY) & (original > 0) & removed.isNotNull())
        .select(
            *LINE_KEY, "feed", "logged_at", (removed / original).alias("removed_share")
        )
        .distinct()
    )
    is_drift = F.coalesce(
        F.col("removed_share") > factor * F.col("usual_share"), F.lit(False)
    )
    return (
        ordered_window(
            materialize(checks, "checks"), ["feed"], ["logged_at", *LINE_KEY]
        )
        .with_nearby(collect_recent_rates, behind=recent_runs)
        .result()
        .withColumn("usual_share", array_median(F.col("recent")))
        .select(
            *LINE_KEY,
            "feed",
            "removed_share",
            "usual_share",
            is_drift.alias("is_drift")
        )
    )


def journal_quality_drift(
    spark: SparkSession, data_dir: str, recent_runs: int = 7, factor: float = 2.0
) -> DataFrame:
    """Flag runs with a much higher record removal rate than recent runs of the same feed."""
    return detect_quality_drift(
        read_table(spark, data_dir, "journal_lines"), recent_runs, factor
    )
