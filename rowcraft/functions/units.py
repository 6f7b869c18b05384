"""Unit conversions and time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_celsius_to_fahrenheit(value: Column) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, in double, rounded half up to 2 places."""
    return F.round(value.cast("double") * F.lit(0.1) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0), 2)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
