"""One whole round of monitoring: fetch, publish, consume, alert.

Every location is fetched once. Accepted replies go through the readings topic
and its consumer into the store of points, as in the separate jobs. The
result says for each location how far it came, so that one location's failure
shows in its own row and nowhere else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.functions.aqi import alert_columns
from haze.operators import history
from haze.sources import service, store
from haze.sources.topic import stream_files, stream_topic
from haze.streaming import run_until_caught_up
from haze.streaming.ingest import start_ingest
from haze.streaming.publish import start_publish

LOCATION = ("country", "city")
ONCE = {"availableNow": True}


def monitor_locations(requests: DataFrame, make_transport: Callable[[], service.Transport], folder: str,
                      max_attempts: int = service.MAX_ATTEMPTS, retry_wait_s: float = service.RETRY_WAIT_S,
                      servers: str | None = None, broker: dict[str, str] | None = None) -> DataFrame:
    """One row per location of ``requests``: why its fetch was rejected, or its reading, alert and ``stored``.

    ``requests`` has distinct (country, city) with coordinates and what the
    transport needs. ``folder`` is this run's own: it receives the replies, the
    publish log, the points and, without ``servers``, the topic. With
    ``servers``, messages go to that broker and come back from it; ``broker``
    holds further connection options. ``stored`` tells whether the consumer
    kept the reading as a point.
    """
    spark = requests.sparkSession
    fetched = service.store_fetches(service.fetch_history(
        requests, make_transport, max_attempts, retry_wait_s, run_id=folder), f"{folder}/responses")
    options = None if servers is None else broker or {}
    run_until_caught_up(start_publish(stream_files(spark, folder, "responses", fetched.schema), servers or f"{folder}/topic",
                                      f"{folder}/published", f"{folder}/publishing", ONCE, options))
    messages = (stream_topic(spark, folder, name="topic") if servers is None
                else stream_topic(spark, servers, "kafka", options=options))
    run_until_caught_up(start_ingest(messages, f"{folder}/points", f"{folder}/ingesting", ONCE))

    split = history.split_responses(fetched)
    heads = history.head_readings(history.accepted_responses(split)).drop(*LOCATION)
    rows = split.select("fetch_id", *LOCATION, "fetched_at", "reject_reason").join(heads, "fetch_id", "left")
    if store.exists(spark, f"{folder}/points"):
        points = spark.read.parquet(f"{folder}/points").select(*LOCATION, "time_ns").distinct()
        rows = rows.withColumn("time_ns", F.unix_micros("fetched_at") * 1000).join(
            points.withColumn("stored", F.lit(True)), [*LOCATION, "time_ns"], "left")
    else:
        rows = rows.withColumn("stored", F.lit(False))
    return rows.select(*LOCATION, "reject_reason", *history.RECORD_MEASURES, "aqi",
                       *[c.alias(n) for n, c in alert_columns("aqi").items()], F.coalesce("stored", F.lit(False)).alias("stored"))
