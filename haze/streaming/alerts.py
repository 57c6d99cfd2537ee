"""Each location's current alert, kept up to date as readings stream in.

State is one row per location: the newest reading seen so far by
(event_time, partition, offset). A reading that is older than the state,
or a copy of one already seen, changes nothing; a newer one replaces the
state and emits the location's new alert. There is no event-time expiry:
a location's alert stays until a newer reading arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from haze.functions.aqi import alert_columns
from haze.functions.keys import with_location_key
from haze.session import ship_package

LATEST_SCHEMA = "country string, city string, event_us long, partition int, offset long, aqi int"
STATE_SCHEMA = "event_us long, partition int, offset long, aqi int"
ALERT_COLUMNS = ("country", "city", "event_time", "partition", "offset", "aqi", "band",
                 "severity", "message")


def _advance(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    best = state.get if state.exists else None
    changed = False
    for pdf in batches:
        if pdf.empty:
            continue
        top = pdf.sort_values(["event_us", "partition", "offset"]).iloc[-1]
        cand = (int(top["event_us"]), int(top["partition"]), int(top["offset"]), int(top["aqi"]))
        if best is None or cand[:3] > tuple(best[:3]):
            best, changed = cand, True
    if changed:
        state.update(best)
        yield pd.DataFrame([{"country": key[0], "city": key[1], "event_us": best[0],
                             "partition": best[1], "offset": best[2], "aqi": best[3]}])


ORDER_COLUMNS = ["event_us", "partition", "offset"]


def _newest_in_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each location's newest row among one input partition's rows (no shuffle).

    Run before the stateful step, so a location that sends very many readings
    in one micro-batch crosses the shuffle as one row per input partition.
    """
    best = None
    for pdf in frames:
        if pdf.empty:
            continue
        both = pdf if best is None else pd.concat([best, pdf], ignore_index=True)
        both = both.sort_values(ORDER_COLUMNS, kind="stable")
        best = both.drop_duplicates(["country", "city"], keep="last")
    if best is not None:
        yield best


def alert_updates(complete_readings: DataFrame) -> DataFrame:
    """Stream of alert changes: one row each time a location's newest reading moves on."""
    ship_package(complete_readings.sparkSession)
    keyed = with_location_key(complete_readings).select(
        "country", "city", F.unix_micros("event_time").alias("event_us"), "partition", "offset",
        "aqi")
    reduced = keyed.mapInPandas(_newest_in_partition, LATEST_SCHEMA)
    latest = reduced.groupBy("country", "city").applyInPandasWithState(
        _advance, LATEST_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    return latest.select("country", "city", F.timestamp_micros("event_us").alias("event_time"),
                         "partition", "offset", "aqi", *alert_columns("aqi").values()) \
        .toDF(*ALERT_COLUMNS)


def start_alert_log(updates: DataFrame, log_path: str, checkpoint: str, trigger: dict):
    """Append each batch's alert changes to a log, idempotently per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{log_path}/batch={batch_id:012d}")

    return (updates.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def current_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The current alert per location: its newest entry in the alert log."""
    log = spark.read.option("basePath", log_path).parquet(f"{log_path}/batch=*")
    newest = F.max_by(F.struct(*ALERT_COLUMNS[2:]), F.struct("event_time", "partition", "offset"))
    return log.groupBy("country", "city").agg(newest.alias("a")).select(
        "country", "city", *[F.col(f"a.{c}").alias(c) for c in ALERT_COLUMNS[2:]])
