"""Detect login anomalies: event delivery issues and logins from multiple territories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions import times
from sparkroster.sources.tables import read_table


def compute_delivery_metrics(events: DataFrame) -> DataFrame:
    """Count total, redelivered, missing-timestamp, early and late logins per office."""
    lag = (
        F.unix_micros("received_at") - F.unix_micros("login_at")
    ) / times.MICROS_PER_SECOND
    logins = events.groupBy("login_id", "office_code", lag.alias("lag")).agg(
        F.count("*").alias("deliveries")
    )
    return logins.groupBy("office_code").agg(
        F.count("*").alias("login_count"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered_count"),
        F.count_if(F.isnull("lag")).alias("untimed_count"),
        F.count_if(F.col("lag") < 0).alias("early_count"),
        F.count_if(F.col("lag") > times.SECONDS_PER_HOUR).alias("over_an_hour_count"),
        F.count_if(F.col("lag") > times.SECONDS_PER_DAY).alias("over_a_day_count"),
        F.max("lag").alias("max_lag_seconds"),
    )


def login_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag and redelivery counts for each office's login events."""
    return compute_delivery_metrics(read_table(spark, data_dir, "login_events"))


def find_multi_territory_days(events: DataFrame, offices: DataFrame) -> DataFrame:
    """Return each employee and UTC date with logins from offices in more than one territory."""
    enriched = events.dropna(subset=["employee_id", "login_at"]).join(
        offices.filter(F.isnotnull("territory")), "office_code"
    )
    login_date = times.utc_date("login_at").alias("login_date")
    return (
        enriched.groupBy("employee_id", login_date)
        .agg(
            F.sort_array(F.collect_set("territory")).alias("territories"),
            F.min("login_at").alias("first_login_at"),
            F.max("login_at").alias("last_login_at"),
        )
        .filter(F.size("territories") > 1)
    )


def multi_territory_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts used in multiple territories on one day, which may be shared or compromised."""
    events = read_table(spark, data_dir, "login_events")
    return find_multi_territory_days(events, read_table(spark, data_dir, "offices"))
