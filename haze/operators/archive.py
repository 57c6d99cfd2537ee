"""One hourly series per location from everything collected, and its spells of unhealthy air."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haze.functions.numeric import present
from haze.functions.times import utc_floor, utc_step
from haze.operators.trends import LOCATION, TREND_MEASURES

UNHEALTHY_ABOVE = 100
HOUR = (*LOCATION, "hour")


def hourly_archive(rollup: DataFrame, series: DataFrame) -> DataFrame:
    """Hourly means of the topic's readings, with holes filled from history records.

    ``rollup`` is an hourly trend rollup and ``series`` a merged history series.
    Of several history records in one hour the latest counts. ``filled`` names
    the measures taken from history.
    """
    topic = rollup.select(*LOCATION, F.col("window_start").alias("hour"), "readings",
                          *[F.col(f"{m}_mean").alias(f"{m}_mean") for m in TREND_MEASURES])
    record = F.struct(*[F.col(m).cast("double").alias(m) for m in TREND_MEASURES])
    history = (series.groupBy(*LOCATION, utc_floor(F.col("record_time"), "hour").alias("hour"))
               .agg(F.max_by(record, "record_time").alias("record")))

    def spare(m: str) -> Column:
        value = F.col(f"record.{m}")
        return F.when(F.col(f"{m}_mean").isNull() & present(value), value)

    names = F.array(*[F.when(spare(m).isNotNull(), F.lit(m)) for m in TREND_MEASURES])
    return topic.join(history, list(HOUR), "full").select(
        *HOUR, F.coalesce("readings", F.lit(0).cast("long")).alias("readings"),
        *[F.coalesce(f"{m}_mean", spare(m)).alias(m) for m in TREND_MEASURES],
        F.array_compact(names).alias("filled"))


def unhealthy_spells(archive: DataFrame) -> DataFrame:
    """Longest runs of successive hours with an AQI above UNHEALTHY_ABOVE, per location.

    An hour without a row or without an AQI ends a spell. Each location has one
    row an hour at most, so its ordered pass stays small however often it reports.
    """
    bad = archive.filter(F.col("aqi") > UNHEALTHY_ABOVE)
    number = F.row_number().over(Window.partitionBy(*LOCATION).orderBy("hour"))
    # Hours that follow each other keep the same distance from their number.
    spells = bad.withColumn("spell", F.unix_seconds("hour") - 3600 * number).groupBy(*LOCATION, "spell").agg(
        F.min("hour").alias("start_time"), utc_step(F.max("hour"), "hour").alias("end_time"),
        F.count("*").alias("hours"), F.max("aqi").alias("peak_aqi"),
        F.min_by("hour", F.struct(-F.col("aqi"), "hour")).alias("peak_time"),
        F.avg("pm25").alias("pm25_mean"))
    return spells.drop("spell")
