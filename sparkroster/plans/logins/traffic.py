"""Login traffic metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions import times
from sparkroster.operators.skew import HotKeys
from sparkroster.sources.tables import read_table

DAYS_PER_WEEK = 7
# 2**14 registers give a standard error of 0.8% in a sketch of at most 16 kB.
SKETCH_BITS = 14


def deduplicate_logins(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate batch or streaming logins, returning `login_at` and the given columns.

    Events with a null timestamp are dropped. Rows that share a `login_id` are exact duplicates,
    so `distinct` is sufficient.
    """
    timestamped = events.filter(F.isnotnull("login_at"))
    return (
        timestamped.select("login_id", "login_at", *columns).distinct().drop("login_id")
    )


def _count_traffic(logins: DataFrame, *keys) -> DataFrame:
    return logins.groupBy(*keys).agg(
        F.count("*").alias("login_count"),
        F.count_distinct("employee_id").alias("employee_count"),
    )


def count_by_minute_and_second(events: DataFrame) -> DataFrame:
    """Count logins and distinct employees by minute and second within the hour."""
    return _count_traffic(
        deduplicate_logins(events, "employee_id"),
        times.utc_minute("login_at").alias("login_minute"),
        times.utc_second("login_at").alias("login_second"),
    )


def login_clock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins by minute and second; scheduled, automated traffic shows up as spikes."""
    return count_by_minute_and_second(read_table(spark, data_dir, "login_events"))


def count_by_local_time(events: DataFrame, offices: DataFrame) -> DataFrame:
    """Count logins and distinct employees by territory and office-local weekday and hour."""
    logins = deduplicate_logins(events, "employee_id", "office_code")
    offset_seconds = (
        F.col("utc_offset_minutes").cast("bigint") * times.SECONDS_PER_MINUTE
    )
    local_time = times.add_seconds("login_at", offset_seconds)
    return _count_traffic(
        logins.join(offices, "office_code", "left"),
        "territory",
        times.utc_weekday(local_time).alias("local_weekday"),
        times.utc_hour(local_time).alias("local_hour"),
    )


def local_login_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekday-by-hour login heatmap per territory, in office-local time."""
    events = read_table(spark, data_dir, "login_events")
    return count_by_local_time(events, read_table(spark, data_dir, "offices"))


def estimate_active_employees(events: DataFrame) -> DataFrame:
    """Estimate the distinct employees who logged in on each date and in its trailing week.

    One scan builds a HyperLogLog sketch per day; each weekly estimate unions seven sketches.
    """
    daily_sketches = (
        events.filter(F.isnotnull("login_at") & F.isnotnull("employee_id"))
        .groupBy(times.utc_date("login_at").alias("day"))
        .agg(F.hll_sketch_agg("employee_id", SKETCH_BITS).alias("sketch"))
    )
    daily_estimate = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.lit(list(range(DAYS_PER_WEEK))))
        )
        .groupBy(F.date_add("day", "days_later").alias("login_date"))
        .agg(
            F.max(daily_estimate).alias("daily_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_estimate"),
        )
        .filter(F.isnotnull("daily_estimate"))
    )


def approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing weekly active employee counts from login events."""
    return estimate_active_employees(read_table(spark, data_dir, "login_events"))


def find_busiest_accounts(events: DataFrame, threshold_divisor: int) -> DataFrame:
    """Return accounts with at least `1 / threshold_divisor` of the events, including duplicates.

    The first scan finds candidate hot keys, and the second counts them exactly.
    """
    accounts = events.filter(F.isnotnull("employee_id")).select("employee_id")
    hot_keys = HotKeys.of(accounts, ["employee_id"], threshold_divisor)
    return (
        hot_keys.mark(accounts)
        .filter(F.isnotnull("hot_shares"))
        .groupBy("employee_id")
        .agg(F.count("*").alias("row_estimate"))
        .filter(F.col("row_estimate") * threshold_divisor >= hot_keys.total)
    )


def approx_busiest_accounts(
    spark: SparkSession, data_dir: str, threshold_divisor: int = 1000
) -> DataFrame:
    """Find accounts that generate a disproportionate share of login traffic."""
    return find_busiest_accounts(
        read_table(spark, data_dir, "login_events"), threshold_divisor
    )
