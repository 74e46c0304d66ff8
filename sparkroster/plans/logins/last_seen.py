"""Last-login jobs: time-based patterns, timestamp updates, and dormant account detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.times import utc_date, utc_hour, utc_weekday
from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import join_summary
from sparkroster.sources.outputs import publish
from sparkroster.sources.tables import read_clean_employees, read_table

REPORT_DATE = date(2026, 3, 1)


def _count_by_period(records: DataFrame, period: Column, avg_alias: str) -> DataFrame:
    return records.groupBy(period).agg(
        F.count("*").alias("login_count"), F.avg("satisfaction_score").alias(avg_alias)
    )


def count_by_login_hour(records: DataFrame) -> DataFrame:
    """Return the record count and mean satisfaction per last-login hour, sorted by hour."""
    hour = utc_hour("last_login").alias("login_hour")
    return _count_by_period(records, hour, "avg_satisfaction_during_hour").orderBy(
        "login_hour"
    )


def login_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish employee counts by last-login hour."""
    patterns = count_by_login_hour(read_clean_employees(spark, data_dir))
    return publish(patterns, "login_patterns", output_dir)


def count_by_login_weekday(records: DataFrame) -> DataFrame:
    """Return the record count and mean satisfaction per last-login weekday."""
    weekday = utc_weekday("last_login").alias("login_day_of_week")
    return _count_by_period(records, weekday, "avg_satisfaction")


def login_weekday_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by last-login weekday."""
    return count_by_login_weekday(read_clean_employees(spark, data_dir))


def update_last_login(records: DataFrame, events: DataFrame) -> DataFrame:
    """Update `last_login` if the latest event is newer; keep the old value as `previous_login`."""
    latest_logins = (
        events.filter(F.isnotnull("employee_id"))
        .groupBy(F.col("employee_id").alias("id"))
        .agg(F.max("login_at").alias("_logged"))
    )
    return (
        join_summary(records, latest_logins, ["id"], "left")
        .withColumn("previous_login", F.col("last_login"))
        .withColumn("last_login", F.greatest("last_login", "_logged"))
        .drop("_logged")
    )


def refresh_last_login(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean records with `last_login` updated from the login events."""
    events = read_table(spark, data_dir, "login_events")
    refreshed = update_last_login(read_clean_employees(spark, data_dir), events)
    return publish(refreshed, "refreshed_employees", output_dir).select(
        "id",
        "previous_login",
        "last_login",
        (~F.col("last_login").eqNullSafe(F.col("previous_login"))).alias("was_updated"),
    )


def find_dormant_accounts(
    records: DataFrame, events: DataFrame, report_date: date, max_idle_days: int
) -> DataFrame:
    """Return active ids that, as of `report_date`, never logged in or exceed `max_idle_days` idle.

    Records and login events are unioned and aggregated once to avoid a join.
    """
    activity = union_all(
        [
            records.select("id", F.col("last_login").alias("seen_at"), "is_active"),
            events.select(
                F.col("employee_id").alias("id"), F.col("login_at").alias("seen_at")
            ),
        ]
    )
    report_day = F.lit(report_date).cast("date")
    login_before_report = F.when(utc_date("seen_at") < report_day, F.col("seen_at"))
    idle_days = F.datediff(report_day, utc_date("last_seen"))
    return (
        activity.groupBy("id")
        .agg(
            F.bool_or("is_active").alias("is_active"),
            F.max(login_before_report).alias("last_seen"),
        )
        .filter(
            F.col("is_active") & (F.isnull("last_seen") | (idle_days > max_idle_days))
        )
        .select("id", "last_seen", idle_days.alias("idle_days"))
    )


def dormant_active_accounts(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    max_idle_days: int = 90,
) -> DataFrame:
    """List active employees with no login in the `max_idle_days` before `report_date`."""
    records = read_clean_employees(spark, data_dir)
    events = read_table(spark, data_dir, "login_events")
    return find_dormant_accounts(records, events, report_date, max_idle_days)
