"""Helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    substring,
    timestamp_add,
    translate,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# API timestamps look like "Mon Jun 13 09:30:00 +0000 2022".
_TIMESTAMP_PATTERN = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}\z"
_TIMESTAMP_FORMAT = "MMM dd HH:mm:ss Z yyyy"
_REQUEST_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)-(\d\d)\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_epoch_seconds(time_text: Column | str) -> Column:
    """Parse an API timestamp string to epoch seconds, or null if truncated or invalid."""
    timestamp = try_to_timestamp(substring(time_text, 5, 26), lit(_TIMESTAMP_FORMAT))
    return when(rlike(time_text, lit(_TIMESTAMP_PATTERN)), unix_seconds(timestamp))


def parse_time(time_text: Column | str) -> Column:
    """Parse an API timestamp string to a UTC timestamp, or null if truncated or invalid."""
    return epoch_to_timestamp(parse_epoch_seconds(time_text))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return timestamp_add("SECOND", seconds, expr(_EPOCH))


def epoch_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return epoch_to_timestamp(seconds).cast("date")


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a UTC timestamp column to whole epoch seconds."""
    # Count from year 1 so that integer division rounds down, even before 1970.
    since_year_one = "({} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL 1 SECOND"
    return expr(
        f"{since_year_one.format(timestamp_col)} - {since_year_one.format(_EPOCH)}"
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def parse_request_stamp(stamp: Column | str) -> Column:
    """Parse a stored ``request_datetime``; null unless it is exactly one valid timestamp."""
    parsed = regexp_replace(stamp, _REQUEST_TIMESTAMP_PATTERN, "$1 $2:$3:$4").try_cast(
        "timestamp_ntz"
    )
    return when(rlike(stamp, lit(_REQUEST_TIMESTAMP_PATTERN)), parsed)


def write_stamp_day(stamp: Column | str) -> Column:
    """Parse the date prefix of a write timestamp, or return null if there is none."""
    return translate(regexp_extract(stamp, r"^\d{4}_\d\d_\d\d", 0), "_", "-").try_cast(
        "date"
    )
