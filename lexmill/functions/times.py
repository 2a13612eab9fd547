"""UTC timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000

_UTC_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_utc(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDThh:mm:ssZ`` timestamp. Other formats and invalid times return null."""
    return F.when(text.rlike(_UTC_INSTANT), text.try_cast("timestamp_ltz"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(_epoch_hours(timestamp) / 24).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_epoch_hours(timestamp) * HOUR_MICROS)


def _epoch_hours(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / 3600)
