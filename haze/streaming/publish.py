"""Stored history replies to the readings topic, as a stream.

Each accepted reply becomes one reading message built from its first record
(the producer's behaviour), with all nine keys and the fetch time as the
reading time. Rejected fetches publish nothing. A publish log keyed by fetch
id skips replies that an earlier batch published. The topic is a broker's or
a folder of files with the broker's record columns. In the folder, a batch
replayed after a failure replaces its own files, so nothing is published
twice. A broker gets every message at least once: a failed send fails the
batch, which is then sent again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.operators.history import reply_messages
from haze.sources import store
from haze.sources.topic import write_topic

LOG_COLUMNS = ("fetch_id", "key", "topic", "value")


def publish_batch(batch: DataFrame, topic_sink: str, log_path: str, name: str,
                  broker: dict[str, str] | None = None) -> None:
    """Publish a batch under ``name``; the same batch again replaces what it wrote before.

    With ``broker`` (connection options), ``topic_sink`` is the list of its servers.
    """
    spark = batch.sparkSession
    msgs = reply_messages(batch).persist()
    try:
        if store.exists(spark, log_path):
            log = spark.read.schema("fetch_id long, batch string").parquet(log_path)
            done = log.filter(F.col("batch") != name).select("fetch_id")
            msgs_new = msgs.join(done, "fetch_id", "left_anti")
        else:
            msgs_new = msgs
        msgs_new = msgs_new.persist()
        if broker is None:
            records = msgs_new.select(
                "key", "value", "topic", F.lit(0).alias("partition"), F.col("fetch_id").alias("offset"),
                F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
            records.write.mode("overwrite").parquet(f"{topic_sink}/batch={name}")
        else:
            write_topic(msgs_new, topic_sink, "kafka", options=broker)
        msgs_new.write.mode("overwrite").parquet(f"{log_path}/batch={name}")
        msgs_new.unpersist()
    finally:
        msgs.unpersist()


def start_publish(responses: DataFrame, topic_sink: str, log_path: str, checkpoint: str,
                  trigger: dict, broker: dict[str, str] | None = None):
    """Start publishing a stream of stored replies into ``topic_sink``, a folder or, with ``broker``, servers."""
    run = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]  # batch numbers start anew with each checkpoint

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, topic_sink, log_path, f"{run}-{batch_id:012d}", broker)

    return (responses.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
