"""Numeric helpers with explicit handling of NaN and infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    """The value if finite, else null."""
    return F.when(finite(c), c)


def truncate_to_long(c: Column) -> Column:
    """Truncate toward zero to a long; null if not finite or out of range."""
    return F.when(finite(c), c.try_cast("long"))


def present(c: Column) -> Column:
    """Not null and, for floating values, not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def timestamp_from_seconds(seconds: Column) -> Column:
    """Epoch seconds (a double) to a timestamp, rounded to the microsecond."""
    micros = F.round(seconds * F.lit(1_000_000.0)).try_cast("long")
    return F.when(finite(seconds), F.timestamp_micros(micros))
