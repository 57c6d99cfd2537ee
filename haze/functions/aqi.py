"""Air quality index bands.

The dashboard's alert rule: an AQI above 100 is unhealthy, above 50 moderate,
otherwise good. Both bounds are strict, so 50 is still good and 100 still
moderate. A missing AQI has no band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert levels in rising order: (band, severity, message, lower bound exclusive).
GOOD = ("Good", "success", "Good Air Quality")
MODERATE = ("Moderate", "info", "Moderate Air Quality")
UNHEALTHY = ("Unhealthy", "warning", "Unhealthy Air Quality!")
MODERATE_ABOVE = 50
UNHEALTHY_ABOVE = 100


def _pick(aqi: Column, index: int) -> Column:
    return (F.when(aqi > UNHEALTHY_ABOVE, F.lit(UNHEALTHY[index]))
            .when(aqi > MODERATE_ABOVE, F.lit(MODERATE[index]))
            .when(aqi.isNotNull(), F.lit(GOOD[index])))


def band(aqi: Column) -> Column:
    return _pick(aqi, 0)


def severity(aqi: Column) -> Column:
    return _pick(aqi, 1)


def message(aqi: Column) -> Column:
    return _pick(aqi, 2)


def alert_columns(aqi: str = "aqi") -> dict[str, Column]:
    """The band, severity and message columns for an AQI column."""
    c = F.col(aqi)
    return {"band": band(c), "severity": severity(c), "message": message(c)}
