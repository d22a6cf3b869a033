"""Date and week expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    trunc,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def to_utc_date(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / _SECONDS_PER_DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    return trunc(to_utc_date(time), "week")


def written_day(iso_text: Column | str) -> Column:
    """Extract the local date from an ISO timestamp, or null if the string does not start with a valid date."""
    return regexp_extract(
        iso_text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
    ).try_cast("date")
