"""How well each partition of the topic is doing: gaps, repeats, rejects and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.functions.numeric import seconds_between
from haze.operators.readings import complete, decode_stream

PARTITION = ("topic", "partition")


def topic_health(messages: DataFrame, delay_seconds: float = 3600.0) -> DataFrame:
    """One row per topic partition, counting every record once however often it is stored.

    ``resent`` counts records whose exact bytes were sent before, in whichever
    partition; ``rejected`` those that are no complete reading; ``late`` complete
    ones that arrived more than ``delay_seconds`` after they were measured.
    """
    has_value = F.coalesce(F.octet_length("value") > 0, F.lit(False))
    records = decode_stream(messages).withColumn("has_value", has_value).drop("value").distinct()
    usable = complete(records)
    late = seconds_between(F.col("broker_time"), F.col("event_time")) > delay_seconds
    counted = records.groupBy(*PARTITION).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records"),
        F.max("broker_time").alias("last_broker_time"), F.count_if("has_value").alias("sent"),
        F.count_if(~usable).alias("rejected"), F.count_if(usable & late).alias("late"))
    # Stored copies don't change which record was first, so the raw rows do here.
    first = (messages.filter(has_value).groupBy("value")
             .agg(F.min_by(F.struct(*PARTITION), F.struct("timestamp", "partition", "offset")).alias("at"))
             .groupBy("at.topic", "at.partition").agg(F.count("*").alias("originals")))
    return counted.join(first, list(PARTITION), "left").select(
        *PARTITION, "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "last_broker_time", (F.col("sent") - F.coalesce("originals", F.lit(0))).alias("resent"), "rejected", "late")
