"""Expressions for purchase timestamps (``yyyy-MM-dd HH:mm:ss+hhmm``) and dates (``yyyy-MM-dd``).

Results are independent of the session's time zone and parser policy. Malformed input returns null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numbers import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Checks the format only. Casting to a timestamp validates the date, the time and that the offset is
# within 18 hours, but would accept many other formats.
TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d\d\d\z"


def epoch_seconds(text: Column) -> Column:
    """Parse a purchase timestamp into seconds since the Unix epoch."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN), F.unix_seconds(text.try_cast("timestamp"))
    )


def _when_valid_timestamp(text: Column, value: Column) -> Column:
    return F.when(epoch_seconds(text).isNotNull(), value)


def extract_local_date(text: Column) -> Column:
    """Extract the local date, without applying the UTC offset."""
    return _when_valid_timestamp(text, text.substr(1, 10))


def extract_local_hour(text: Column) -> Column:
    """Extract the hour in the buyer's local time."""
    return _when_valid_timestamp(text, text.substr(12, 2).cast("int"))


def offset_minutes(text: Column) -> Column:
    """Extract the signed UTC offset in minutes: ``-0330`` returns -210."""
    hours = text.substr(20, 3).cast("int")
    hours_and_minutes = text.substr(20, 5).cast("int")
    return _when_valid_timestamp(text, hours * 60 + hours_and_minutes % 100)


def utc_text(seconds: Column) -> Column:
    """Format epoch seconds as a purchase timestamp with the offset ``+0000``."""
    utc_timestamp = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(utc_timestamp.cast("string"), F.lit("+0000"))


def to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date string."""
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int")).cast("string")


def to_epoch_day(day: Column) -> Column:
    """Convert a date to the number of days since 1970-01-01."""
    return F.unix_date(day.cast("date"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given day, as a date."""
    return F.date_sub(day.cast("date"), F.weekday(day.cast("date")))


def validate_date_string(day: str) -> str:
    """Validate an ISO date and return it as ``yyyy-MM-dd``. Dates are compared as strings, so the format matters."""
    return date.fromisoformat(day).isoformat()
