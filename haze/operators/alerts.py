"""AQI alerts over decoded readings: bands, current alerts, band changes, counts.

Aggregations over locations first group by the names exactly as sent, so the
shuffle carries one partial row per spelling, and only then merge spellings
into location key text. A location holding a large share of all readings is
therefore combined on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haze.functions.aqi import alert_columns, band
from haze.functions.keys import with_location_key
from haze.functions.numeric import seconds_between
from haze.functions.times import utc_date, utc_floor
from haze.session import checkpoint_root

ORDER = ("event_time", "partition", "offset")
LOCATION = ("country", "city")


def classify_aqi(readings: DataFrame) -> DataFrame:
    """Attach band, severity and message to every reading by its AQI."""
    return readings.select("partition", "offset", "aqi", *alert_columns("aqi").values()) \
        .toDF("partition", "offset", "aqi", "band", "severity", "message")


def _rekey(df: DataFrame) -> DataFrame:
    """Turn raw (country, city) into key text, dropping unusable keys."""
    return with_location_key(df)


def current_alerts(readings: DataFrame) -> DataFrame:
    """Each location's alert from its latest reading by (event_time, partition, offset).

    The latest reading is taken per spelling first, then across the spellings
    of one location, which gives the same answer as one pass over key text.
    """
    latest = F.max_by(F.struct(*ORDER, "aqi"), F.struct(*ORDER))
    per_spelling = readings.groupBy(*LOCATION).agg(latest.alias("r"))
    per_location = (_rekey(per_spelling)
                    .groupBy(*LOCATION)
                    .agg(F.max_by("r", F.struct(*[F.col(f"r.{c}") for c in ORDER])).alias("r")))
    return per_location.select(
        *LOCATION, "r.event_time", "r.partition", "r.offset", "r.aqi",
        *[c.alias(n) for n, c in alert_columns("r.aqi").items()])


def alert_changes(readings: DataFrame, bucket: str = "hour") -> DataFrame:
    """Readings at which a location's band differs from its previous reading's.

    The ordered pass is split into time buckets per location, so a busy
    location spreads over many tasks: the previous band inside a bucket comes
    from ``lag``, and the first reading of a bucket takes the last band of the
    location's preceding non-empty bucket. Bucket ends are read off windowed
    rows too, of which only one small row per bucket moves again.
    """
    keyed = (_rekey(readings)
             .select(*LOCATION, *ORDER, "aqi", band(F.col("aqi")).alias("band"))
             .withColumn("bucket", utc_floor(F.col("event_time"), bucket)))
    in_bucket = Window.partitionBy(*LOCATION, "bucket").orderBy(*ORDER)
    ranked = keyed.withColumns({
        "prev_in_bucket": F.lag("band").over(in_bucket),
        "last_in_bucket": F.lead(F.lit(True)).over(in_bucket).isNull(),
    })
    ends = ranked.filter("last_in_bucket").select(*LOCATION, "bucket", "band")
    carry = ends.select(
        *LOCATION, "bucket",
        F.lag("band").over(Window.partitionBy(*LOCATION).orderBy("bucket")).alias("carry"))
    joined = ranked.join(carry, [*LOCATION, "bucket"], "left")
    previous = F.when(F.col("prev_in_bucket").isNull(), F.col("carry")) \
        .otherwise(F.col("prev_in_bucket"))
    return (joined.withColumn("previous_band", previous)
            .filter(~F.col("band").eqNullSafe(F.col("previous_band")))
            .select(*LOCATION, *ORDER, "aqi", "band", "previous_band"))


def daily_alert_counts(readings: DataFrame) -> DataFrame:
    """Complete readings per location and UTC day, split by band."""
    b = band(F.col("aqi"))

    def n(name):
        return F.count(F.when(b == name, 1))

    per_spelling = (readings.withColumn("date", utc_date(F.col("event_time")))
                    .groupBy(*LOCATION, "date")
                    .agg(F.count(F.lit(1)).alias("readings"), n("Good").alias("good"),
                         n("Moderate").alias("moderate"), n("Unhealthy").alias("unhealthy")))
    return (_rekey(per_spelling).groupBy(*LOCATION, "date")
            .agg(*[F.sum(c).alias(c) for c in ("readings", "good", "moderate", "unhealthy")]))


def location_freshness(readings: DataFrame) -> DataFrame:
    """Latest reading and broker time per location, and its lag behind the newest reading.

    ``readings`` must carry ``broker_time``.
    """
    per_spelling = readings.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("event_time").alias("last_event_time"),
        F.max("broker_time").alias("last_broker_time"))
    # One row per spelling: stored once so the topic is scanned once for both uses.
    checkpoint_root(readings.sparkSession)
    per_spelling = per_spelling.checkpoint()
    per_location = _rekey(per_spelling).groupBy(*LOCATION).agg(
        F.sum("readings").alias("readings"),
        F.max("last_event_time").alias("last_event_time"),
        F.max("last_broker_time").alias("last_broker_time"))
    # The newest reading overall, rows without a usable location included;
    # one number, taken from the small per-spelling summary.
    newest = per_spelling.select(F.max("last_event_time")).scalar()
    return per_location.withColumn(
        "lag_seconds", seconds_between(F.lit(newest).cast("timestamp"), F.col("last_event_time")))


def late_readings(readings: DataFrame, delay_seconds: float = 3600.0) -> DataFrame:
    """Readings that reached the topic more than ``delay_seconds`` after measurement.

    ``readings`` must carry ``broker_time``.
    """
    delay = seconds_between(F.col("broker_time"), F.col("event_time"))
    return (readings.select("partition", "offset", "country", "city", "event_time",
                            "broker_time", delay.alias("delay_seconds"))
            .filter(F.col("delay_seconds") > F.lit(float(delay_seconds))))

