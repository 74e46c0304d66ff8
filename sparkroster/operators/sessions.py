"""Sessionization: grouping events into sessions separated by more than an inactivity timeout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkroster.functions.times import period_index, add_seconds


def events_to_sessions(
    events: DataFrame, key_col: str, timestamp_col: str, count_col: str
) -> DataFrame:
    """Convert each event to a single-event session, as input for `merge_sessions`."""
    return events.select(
        key_col,
        F.col(timestamp_col).alias("session_start"),
        F.col(timestamp_col).alias("session_end"),
        F.lit(1).cast("bigint").alias(count_col),
    )


def merge_sessions(
    sessions: DataFrame, key_col: str, count_col: str, gap_seconds: int
) -> DataFrame:
    """Merge each key's sessions that are at most `gap_seconds` apart, summing `count_col`.

    The result can be merged again with further sessions, in any order. Sessions that start in the
    same `gap_seconds`-wide time bucket always merge, so they are pre-aggregated. The window then
    processes at most one row per key and bucket, even for a hot key.
    """

    def aggregate_sessions(df: DataFrame, group_col: str) -> DataFrame:
        return (
            df.groupBy(key_col, group_col)
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum(count_col).alias(count_col),
            )
            .drop(group_col)
        )

    periods_df = aggregate_sessions(
        sessions.withColumn("_period", period_index("session_start", gap_seconds)),
        "_period",
    )
    window = Window.partitionBy(key_col).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = periods_df.withColumn(
        "_follows_gap",
        F.col("session_start") > add_seconds(max_previous_end, gap_seconds),
    ).withColumn("_session", F.count_if("_follows_gap").over(window))
    return aggregate_sessions(sessionized_df, "_session")
