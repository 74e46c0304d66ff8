"""Streaming jobs for login events.

Events can arrive days late and be redelivered at any time. To avoid losing or double-counting
them, each query tracks the ids it has seen and merges only new events into its table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkroster.functions import times
from sparkroster.operators.joins import StoredLookup
from sparkroster.operators.sessions import events_to_sessions, merge_sessions
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.tables import FILES_PER_BATCH, read_table, stream_table
from sparkroster.sources.versioned import VersionedTable
from sparkroster.streaming.repeats import SeenIds
from sparkroster.streaming.runtime import StreamOutput, await_all

LATE_AFTER_SECONDS = times.SECONDS_PER_HOUR
SESSION_GAP_SECONDS = 30 * times.SECONDS_PER_MINUTE

_HOURLY_SCHEMA = (
    "window_start timestamp, office_code string, login_count bigint, late_count bigint"
)
_SESSIONS_SCHEMA = "employee_id bigint, session_start timestamp, session_end timestamp, login_count bigint"
_ALERTS_SCHEMA = "login_id bigint, employee_id bigint, login_at timestamp, office_code string, reason string"


def hourly_logins(folder: OutputFolder) -> VersionedTable:
    """Return the table of login counts per hour and office.

    Counts are summed across batches, so late events update earlier hours.
    """

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("window_start", "office_code").agg(
            *(F.sum(name).alias(name) for name in ("login_count", "late_count"))
        )

    return folder.table("hourly_logins", _HOURLY_SCHEMA, sum_counts)


def start_hourly_logins(
    events: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Start counting total and late-arriving logins by event-time hour in UTC."""
    seen_ids = SeenIds.at(output.folder, "hourly_logins_seen", "login_id")
    is_late = F.col("received_at") > times.add_seconds("login_at", LATE_AFTER_SECONDS)
    logins_df = events.filter(F.isnotnull("login_at")).select(
        "login_id",
        times.utc_hour_start("login_at").alias("window_start"),
        "office_code",
        is_late.cast("bigint").alias("late_count"),
    )

    def to_counts(new_logins_df: DataFrame) -> DataFrame:
        return new_logins_df.drop("login_id").withColumn("login_count", F.lit(1))

    return [
        output.merge_unseen(
            hourly_logins(output.folder), logins_df, seen_ids, to_counts
        )
    ]


def stream_hourly_logins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Count logins per hour and office from a stream with late and duplicate events."""
    output = StreamOutput.at(spark, output_dir, interval)
    events = stream_table(spark, data_dir, "login_events", files_per_batch)
    await_all(start_hourly_logins(events, output))
    return hourly_logins(output.folder).read()


def login_sessions(folder: OutputFolder) -> VersionedTable:
    """Return the table of sessions per employee, including open sessions.

    A late-arriving login may merge two sessions into one.
    """

    def merge_employee_sessions(sessions_df: DataFrame) -> DataFrame:
        return merge_sessions(
            sessions_df, "employee_id", "login_count", SESSION_GAP_SECONDS
        )

    return folder.table("login_sessions", _SESSIONS_SCHEMA, merge_employee_sessions)


def start_login_sessions(
    events: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Start merging each employee's timestamped logins into `login_sessions`."""
    seen_ids = SeenIds.at(output.folder, "login_sessions_seen", "login_id")
    logins_df = events.select("login_id", "employee_id", "login_at").dropna()

    def to_sessions(new_logins_df: DataFrame) -> DataFrame:
        return events_to_sessions(
            new_logins_df, "employee_id", "login_at", "login_count"
        )

    return [
        output.merge_unseen(
            login_sessions(output.folder), logins_df, seen_ids, to_sessions
        )
    ]


def stream_login_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each employee's login stream, splitting on inactivity gaps over 30 minutes."""
    output = StreamOutput.at(spark, output_dir, interval)
    events = stream_table(spark, data_dir, "login_events", files_per_batch)
    await_all(start_login_sessions(events, output))
    return login_sessions(output.folder).read()


def login_alerts(folder: OutputFolder) -> VersionedTable:
    """Return the append-only table of login alerts."""
    return folder.table("login_alerts", _ALERTS_SCHEMA)


def list_accounts(employees_df: DataFrame) -> DataFrame:
    """Return one row per `employee_id` with a `may_sign_in` flag.

    The flag is true if any of the employee's records is active or `is_active` is null in all.
    """
    return employees_df.groupBy(F.col("id").alias("employee_id")).agg(
        F.coalesce(F.bool_or("is_active"), F.lit(True)).alias("may_sign_in")
    )


def flag_suspect_logins(events: DataFrame, accounts: StoredLookup) -> DataFrame:
    """Return logins by 'unknown' or 'inactive' employees, labeled with that `reason`."""
    reason = F.when(F.isnull("may_sign_in"), "unknown").when(
        ~F.col("may_sign_in"), "inactive"
    )
    return (
        accounts.join(
            events.filter(F.isnotnull("employee_id")), ["employee_id"], "left"
        )
        .select(
            "login_id", "employee_id", "login_at", "office_code", reason.alias("reason")
        )
        .filter(F.isnotnull("reason"))
    )


def start_login_alerts(
    events: DataFrame, employees_df: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Start appending suspicious logins to `login_alerts`. Reads `employees_df` once at startup."""
    seen_ids = SeenIds.at(output.folder, "login_alerts_seen", "login_id")
    accounts = StoredLookup.of(list_accounts(employees_df))
    logins_df = events.select("login_id", "employee_id", "login_at", "office_code")
    to_alerts = partial(flag_suspect_logins, accounts=accounts)
    return [
        output.merge_unseen(login_alerts(output.folder), logins_df, seen_ids, to_alerts)
    ]


def stream_inactive_login_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert for every streamed login by an inactive or unknown employee."""
    output = StreamOutput.at(spark, output_dir, interval)
    events = stream_table(spark, data_dir, "login_events", files_per_batch)
    await_all(
        start_login_alerts(events, read_table(spark, data_dir, "employees"), output)
    )
    return login_alerts(output.folder).read()
