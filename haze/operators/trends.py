"""Trend summaries of readings for monitoring panels.

Rollups run in two steps: partial statistics per location spelling and
window, then a merge across the spellings of one location. Counts, sums,
minima and maxima merge exactly, and the first step combines map-side, so a
very busy location costs no more shuffle than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haze.functions.keys import with_location_key
from haze.functions.numeric import present
from haze.functions.times import utc_date, utc_floor, utc_step

LOCATION = ("country", "city")
TREND_MEASURES = ("pm25", "pm10", "co", "temperature", "humidity", "aqi")


def _usable(c: str) -> Column:
    col = F.col(c)
    return F.when(present(col), col)


def trend_rollup(readings: DataFrame, unit: str) -> DataFrame:
    """Per location and UTC-aligned window of one ``unit`` ('hour' or 'day'):
    readings, and count, mean, min and max of each measure over its present
    (non-null, non-NaN) values.
    """
    start = utc_floor(F.col("event_time"), unit)
    base = readings.filter(F.col("event_time").isNotNull()).withColumn("window_start", start)
    partial = []
    for m in TREND_MEASURES:
        v = _usable(m)
        partial += [F.count(v).alias(f"{m}_n"), F.sum(v).alias(f"{m}_s"),
                    F.min(v).alias(f"{m}_lo"), F.max(v).alias(f"{m}_hi")]
    per_spelling = base.groupBy(*LOCATION, "window_start").agg(
        F.count(F.lit(1)).alias("readings"), *partial)
    merged = []
    for m in TREND_MEASURES:
        merged += [F.sum(f"{m}_n").alias(f"{m}_n"), F.sum(f"{m}_s").alias(f"{m}_s"),
                   F.min(f"{m}_lo").alias(f"{m}_lo"), F.max(f"{m}_hi").alias(f"{m}_hi")]
    per_location = with_location_key(per_spelling).groupBy(*LOCATION, "window_start").agg(
        F.sum("readings").alias("readings"), *merged)
    return per_location.select(*LOCATION, "window_start", *trend_columns(unit))


def trend_columns(unit: str) -> list[Column]:
    """Final trend columns from merged partial statistics (``<m>_n/_s/_lo/_hi``)."""
    cols = [utc_step(F.col("window_start"), unit).alias("window_end"),
            F.col("readings").cast("long").alias("readings")]
    for m in TREND_MEASURES:
        n = F.col(f"{m}_n").cast("long")
        cols += [n.alias(f"{m}_count"),
                 F.when(n > 0, F.col(f"{m}_s").cast("double") / n).alias(f"{m}_mean"),
                 F.col(f"{m}_lo").alias(f"{m}_min"), F.col(f"{m}_hi").alias(f"{m}_max")]
    return cols


def hourly_trend_rollup(readings: DataFrame) -> DataFrame:
    return trend_rollup(readings, "hour")


def daily_trend_rollup(readings: DataFrame) -> DataFrame:
    return trend_rollup(readings, "day")


def pm25_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of PM2.5 per location.

    The quantile sketch is merged across tasks, so one very large location is
    summarised without gathering its values in one place. With the default
    accuracy the rank error is at most n / 10,000.
    """
    keyed = with_location_key(readings.filter(present(F.col("pm25"))))
    q = F.percentile_approx("pm25", [0.5, 0.9, 0.99], accuracy)
    return keyed.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("readings"), q.alias("q")) \
        .select(*LOCATION, "readings", F.col("q")[0].alias("p50"),
                F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def distinct_locations_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct locations reporting each UTC day (HyperLogLog++)."""
    keyed = with_location_key(readings.filter(F.col("event_time").isNotNull()))
    return keyed.groupBy(utc_date(F.col("event_time")).alias("date")).agg(
        F.approx_count_distinct(F.struct(*LOCATION), rsd).alias("locations"))


def worst_locations_by_pm25(readings: DataFrame, k: int = 10, min_readings: int = 50) -> DataFrame:
    """Top ``k`` locations by mean PM2.5 among those with at least ``min_readings``."""
    v = F.col("pm25")
    per_spelling = readings.filter(~F.isnan(v)).groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("s"))
    per_location = with_location_key(per_spelling).groupBy(*LOCATION).agg(
        F.sum("n").alias("readings"), F.sum("s").alias("s"))
    ranked = (per_location.filter(F.col("readings") >= min_readings)
              .select(*LOCATION, "readings", (F.col("s") / F.col("readings")).alias("pm25_mean"))
              .orderBy(F.desc("pm25_mean"), "country", "city")
              .limit(k))
    order = Window.orderBy(F.desc("pm25_mean"), "country", "city")
    return ranked.select(F.row_number().over(order).alias("rank"), *LOCATION,
                         "readings", "pm25_mean")
