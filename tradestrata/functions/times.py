"""Column helpers for parsing, formatting and bucketing trade timestamps in UTC."""

import calendar

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    rlike,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The streaming micro-batch interval, and the refresh interval for the silver and gold layers.
BATCH_SECONDS = 100
REFRESH_SECONDS = 600

# Wire format used by producers: yyyy-MM-dd HH:mm:ss in UTC, with no zone or fractional seconds.
_WIRE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse a wire-format timestamp, returning null for any other format or an invalid date."""
    parsed = concat(text, lit("Z")).try_cast("timestamp")
    return when(rlike(text, lit(_WIRE_TIMESTAMP_PATTERN)), parsed)


def format_timestamp(instant: Column | str) -> Column:
    """Convert a timestamp to a wire-format string, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")


def time_bucket_index(instant: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's epoch-aligned bucket of length ``seconds``."""
    return floor(unix_seconds(instant) / seconds)


def time_bucket_start(instant: Column | str, seconds: int) -> Column:
    """Return the start of a timestamp's epoch-aligned bucket of length ``seconds``."""
    return timestamp_seconds(time_bucket_index(instant, seconds) * seconds)


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("long") * 1_000_000
    )


def second_of_day(instant: Column | str) -> Column:
    """Return the number of whole seconds since midnight UTC."""
    return pmod(unix_seconds(instant), lit(SECONDS_PER_DAY))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return (second_of_day(instant) / SECONDS_PER_HOUR).cast("int")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(time_bucket_index(instant, SECONDS_PER_DAY).cast("int"))


def is_weekend(instant: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_day(instant)) >= int(calendar.SATURDAY)


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts the UTC week."""
    return trunc(utc_day(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(instant), "month")
