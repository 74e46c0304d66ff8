"""Extract UTC date and time fields from timestamps.

`hour`, `to_date` and `date_format` use the session time zone. These helpers use Unix epoch seconds
instead, so results do not depend on the cluster's time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def utc_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return F.lit(aware_dt.isoformat()).cast("timestamp")


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp."""
    offset_micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(instant) + offset_micros)


def period_index(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(period_index(instant, SECONDS_PER_DAY).cast("int"))


def utc_weekday(instant: Column | str) -> Column:
    """Return the UTC day of the week, 'Mon' to 'Sun', regardless of the cluster's locale."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(utc_date(instant)))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(period_index(instant, SECONDS_PER_HOUR), 24).cast("int")


def utc_minute(instant: Column | str) -> Column:
    """Return the UTC minute of the hour, 0 to 59."""
    return F.pmod(period_index(instant, SECONDS_PER_MINUTE), 60).cast("int")


def utc_second(instant: Column | str) -> Column:
    """Return the second of the minute, 0 to 59, dropping fractional seconds."""
    return F.pmod(F.unix_seconds(instant), SECONDS_PER_MINUTE).cast("int")


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        period_index(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
