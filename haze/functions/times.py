"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"hour": 3_600_000_000, "day": 86_400_000_000}


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS["day"])).cast("int"))


def utc_floor(ts: Column, unit: str) -> Column:
    """Start of the UTC-aligned ``unit`` ('hour' or 'day') holding ``ts``."""
    step = _MICROS[unit]
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def utc_step(ts: Column, unit: str) -> Column:
    """``ts`` plus one ``unit``."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(_MICROS[unit]))


def utc_timestamp(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The UTC instant of a calendar hour; null for an impossible date."""
    return F.try_make_timestamp(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC"))
