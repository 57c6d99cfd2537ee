"""PM2.5 percentiles of any period from stored hourly summaries.

A summary is a quantile sketch: it keeps some of an hour's values and how many
others each stands for. Sketches merge, so any range of whole hours is
answered from them, without the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haze.functions.keys import with_location_key
from haze.functions.numeric import present
from haze.functions.times import utc_date, utc_floor

LOCATION = ("country", "city")
SKETCH_SIZE = 1_600  # holds the error in rank well below one percent
PERIODS = ("day", "week", "month")


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """country, city, hour, readings and sketch of PM2.5, per location and UTC hour with a value.

    Readings without a time, a value or a usable location are left out.
    Sketches are built per spelling of a location first, partly where the
    readings lie, so a busy location never lands whole in one task.
    """
    usable = readings.filter(F.col("event_time").isNotNull() & present(F.col("pm25")))
    spelled = usable.groupBy(*LOCATION, utc_floor(F.col("event_time"), "hour").alias("hour")).agg(
        F.count("*").alias("readings"), F.call_function("kll_sketch_agg_double", "pm25", F.lit(SKETCH_SIZE)).alias("sketch"))
    return with_location_key(spelled).groupBy(*LOCATION, "hour").agg(*_merged())


def _merged() -> list[Column]:
    return [F.sum("readings").alias("readings"),
            F.call_function("kll_merge_agg_double", "sketch", F.lit(SKETCH_SIZE)).alias("sketch")]


def _percentiles() -> list[Column]:
    return [F.call_function("kll_sketch_get_quantile_double", "sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)]


def percentiles_between(summaries: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per location, readings and percentiles over the whole hours from ``start`` to before ``end``."""
    merged = summaries.filter((F.col("hour") >= start) & (F.col("hour") < end)).groupBy(*LOCATION).agg(*_merged())
    return merged.select(*LOCATION, "readings", *_percentiles())


def percentiles_by_period(summaries: DataFrame) -> DataFrame:
    """Percentiles per location for each UTC day, week from Monday and calendar month with a value."""
    day = utc_date(F.col("hour"))
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("start_date") if p != "day" else day.alias(
        "start_date")) for p in PERIODS]))
    merged = summaries.select(*LOCATION, "readings", "sketch", starts.alias("p")).groupBy(
        *LOCATION, "p.period", "p.start_date").agg(*_merged())
    return merged.select(*LOCATION, "period", "start_date", "readings", *_percentiles())
