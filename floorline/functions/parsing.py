"""Lenient parsing of the text fields a shop-floor list stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first wall-clock date and time with one- or two-digit parts, a
# four-digit year and mandatory seconds: "1/2/2024 8:5:3" or "01/02/2024 08:05:03".
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"

# An optional minus, digits and an optional decimal fraction, surrounding
# whitespace allowed. Rejects "1,5", "12d", "NaN", "" and "12 pcs".
NUMBER_PATTERN = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"

# Change-feed and list audit times: "2025-06-30T09:40:59Z".
UTC_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_day_first_timestamp(date_text: Column, time_text: Column) -> Column:
    """Combine a ``d/M/yyyy`` date and an ``H:m:s`` time into a wall-clock timestamp.

    NULL when either part is missing, when the text does not have that shape
    or when it names no real instant (31/02, hour 24, second 60). The result is
    ``timestamp_ntz`` and does not depend on the session time zone.
    """
    text = F.concat(date_text, F.lit(" "), time_text)
    # The pattern guarantees six numeric parts; get and try_cast never raise.
    parts = F.split(text, "[/ :]")
    day, month, year, hour, minute, second = [F.get(parts, i).try_cast("int") for i in range(6)]
    parsed = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(text.rlike(DAY_FIRST_PATTERN) & (second < 60) & (minute < 60), parsed)


def parse_utc_instant(text: Column) -> Column:
    """Parse an ISO-8601 UTC time such as ``2025-06-30T09:40:59Z``; NULL if malformed."""
    return F.try_to_timestamp(text, F.lit(UTC_INSTANT_FORMAT))


def numeric_text(text: Column) -> Column:
    """A number written as plain decimal text, as a double; anything else is NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), F.regexp_replace(text, r"\s", "").cast("double"))


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight of a timestamp's wall-clock time."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def local_date_of_instant(instant: Column, utc_offset_hours: int = -3) -> Column:
    """The calendar date of an instant at a fixed UTC offset, independent of the session zone."""
    seconds = F.unix_seconds(instant) + F.lit(utc_offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
