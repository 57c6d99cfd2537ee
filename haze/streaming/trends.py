"""Hourly trend per location on the readings stream, with bounded state.

Readings more than ``lateness`` behind the newest event time seen are
dropped; a window's state is expired once the watermark passes its end, so
state holds only the open hours of each location. Copies of a record are
dropped within the same allowance. Updated windows are appended to a log
per micro-batch; a window's newest log entry is its final value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.functions.keys import with_location_key
from haze.functions.numeric import present
from haze.operators.readings import RECORD_ID
from haze.operators.trends import TREND_MEASURES, trend_columns

LOCATION = ("country", "city")


def stream_rollup(readings: DataFrame, lateness: str = "1 hour", window: str = "1 hour") -> DataFrame:
    """Streaming aggregation of decoded readings into hourly trend windows."""
    timed = readings.filter(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    unique = timed.dropDuplicatesWithinWatermark(list(RECORD_ID))
    keyed = with_location_key(unique)
    aggs = []
    for m in TREND_MEASURES:
        v = F.when(present(F.col(m)), F.col(m))
        aggs += [F.count(v).alias(f"{m}_n"), F.sum(v).alias(f"{m}_s"),
                 F.min(v).alias(f"{m}_lo"), F.max(v).alias(f"{m}_hi")]
    return keyed.groupBy(*LOCATION, F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), *aggs)


def start_rollup_log(rollup: DataFrame, log_path: str, checkpoint: str, trigger: dict):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{log_path}/batch={batch_id:012d}")

    return (rollup.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def rollup_from_log(spark: SparkSession, log_path: str, unit: str = "hour") -> DataFrame:
    """Final trend rows: each window's entry from the latest batch that updated it."""
    log = spark.read.option("basePath", log_path).parquet(f"{log_path}/batch=*")
    stats = [c for c in log.columns if c not in ("country", "city", "w", "batch_id", "batch")]
    newest = F.max_by(F.struct(*stats), F.col("batch_id"))
    final = log.groupBy(*LOCATION, F.col("w.start").alias("window_start")).agg(newest.alias("s"))
    return final.select(*LOCATION, "window_start", "s.*").select(
        *LOCATION, "window_start", *trend_columns(unit))
