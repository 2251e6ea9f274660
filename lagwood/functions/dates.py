"""Strict date parsing. Timestamps are timezone-naive, and invalid input parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"

# Date formats accepted in uploaded files, mapped to mutually exclusive regex patterns.
UPLOAD_DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "yyyy-MM-dd HH:mm:ss": rf"{_YEAR_PATTERN}-\d\d-\d\d {_TIME_PATTERN}",
    "yyyy/MM/dd": rf"{_YEAR_PATTERN}/\d\d/\d\d",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
}


def parse_feed_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, ignoring leading and trailing spaces.

    The format is validated first because Spark's cast alone would also accept ``2016-11``.
    """
    trimmed = F.trim(text)
    is_well_formed = trimmed.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d( {_TIME_PATTERN})?\z")
    return F.when(is_well_formed, trimmed.try_cast("timestamp_ntz"))


def parse_upload_time(text: Column | str) -> Column:
    """Return ``struct(layout, ts)`` for the matching upload date format, or null if invalid."""
    trimmed = F.trim(text)
    year_first = F.regexp_replace(trimmed, r"\A(\d\d?/\d\d?)/(\d{4})\z", "$2/$1")
    ts = F.replace(year_first, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    date_format = F.coalesce(
        *(
            F.when(trimmed.rlike(rf"\A{pattern}\z"), fmt)
            for fmt, pattern in UPLOAD_DATE_FORMATS.items()
        )
    )
    candidate = F.array(F.struct(date_format.alias("layout"), ts.alias("ts")))
    return F.get(
        F.filter(candidate, lambda c: c["layout"].isNotNull() & c["ts"].isNotNull()), 0
    )


def timestamp(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def start_of_day(ts: Column | str) -> Column:
    """Truncate a timestamp to midnight, regardless of the session time zone."""
    return F.to_date(ts).cast("timestamp_ntz")


def start_of_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour, regardless of the session time zone."""
    return start_of_day(ts) + F.make_dt_interval(hours=F.hour(ts))
