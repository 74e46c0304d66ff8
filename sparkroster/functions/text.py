"""Strict parsers for string columns. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casts alone are too lenient: they also accept '2021', '2021-2-3 x' or stray control characters.
_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_DATE = rf"\A *{_DAY} *\z"
_ISO_TIME = rf"\A{_DAY}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?\z"


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits, allowing a sign and surrounding whitespace."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date in the years 0001 to 9999, allowing surrounding spaces."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse a valid yyyy-MM-ddTHH:mm:ss timestamp as UTC, with up to six fractional digits."""
    return F.when(
        text.rlike(_ISO_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
