"""Locations that stop reporting, found while readings stream in.

State is one row per span in which a location kept reporting, that is,
without more than a day between its records. Each micro-batch joins its spans
to the stored ones; what lies between two spans is a silence, and so is the
time since the last span once the topic has moved on by over a day. As spans
join in any order, late records and other batch bounds lead to the same
silences. Time is the broker's, so late readings show that a location reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.functions.keys import with_location_key
from haze.operators.readings import decode_stream

SPANS = "country string, city string, heard_from timestamp, heard_until timestamp"
SILENT_AFTER = "INTERVAL 24 HOURS"


def _span(time: str) -> list[Column]:
    return [F.min(time).alias("heard_from"), F.max(time).alias("heard_until")]


def heard_spans(messages: DataFrame) -> DataFrame:
    """Each location's first and last record of every hour; a row without names is for the topic as a whole."""
    hours = (decode_stream(messages).groupBy("country", "city", F.date_trunc("hour", "broker_time"))
             .agg(*_span("broker_time")).select("country", "city", "heard_from", "heard_until"))
    nobody = F.lit(None).cast("string")
    topic = messages.agg(*_span("timestamp")).select(nobody.alias("country"), nobody.alias("city"), "heard_from", "heard_until")
    return with_location_key(hours).union(topic).filter(F.col("heard_from").isNotNull())


def join_spans(spans: DataFrame) -> DataFrame:
    """Join a location's spans that overlap or lie a day apart at most."""
    place = Window.partitionBy("country", "city").orderBy("heard_from", "heard_until")
    before = F.max("heard_until").over(place.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("heard_from") > before + F.expr(SILENT_AFTER)).cast("int")
    number = F.sum(F.coalesce("apart", F.lit(0))).over(place.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("apart", apart).withColumn("number", number).groupBy("country", "city", "number")
            .agg(F.min("heard_from").alias("heard_from"), F.max("heard_until").alias("heard_until")).drop("number"))


def silences(spans: DataFrame) -> DataFrame:
    """country, city, last_heard, silent_from and heard_again (null while silent) of joined spans."""
    now = spans.agg(F.max(F.unix_micros("heard_until"))).first()[0]
    again = F.lead("heard_from").over(Window.partitionBy("country", "city").orderBy("heard_from"))
    silent_from = F.col("heard_until") + F.expr(SILENT_AFTER)
    return (spans.filter(F.col("country").isNotNull())
            .select("country", "city", F.col("heard_until").alias("last_heard"), silent_from.alias("silent_from"), again.alias("heard_again"))
            .filter(F.col("heard_again").isNotNull() | (F.col("silent_from") < F.timestamp_micros(F.lit(now).cast("long")))))


def start_silence_watch(messages: DataFrame, spans: str, alerts: str, checkpoint: str, trigger: dict):
    """Keep the spans of a topic stream and write an alert when a silence begins, and another when it ends.

    Both folders get one part per batch. A batch that runs again after a failure
    starts from the spans before it and replaces its own parts.
    """
    def part(folder: str, batch_id: int) -> str:
        return f"{folder}/batch={batch_id:012d}"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = spark.read.schema(SPANS).parquet(part(spans, batch_id - 1)) if batch_id else spark.createDataFrame([], SPANS)
        join_spans(known.union(heard_spans(batch))).write.mode("overwrite").parquet(part(spans, batch_id))
        new = spark.read.schema(SPANS).parquet(part(spans, batch_id))
        silences(new).exceptAll(silences(known)).write.mode("overwrite").parquet(part(alerts, batch_id))

    return messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def current_silences(spark: SparkSession, spans: str) -> DataFrame:
    """All silences up to the newest batch."""
    stored = spark.read.schema(f"{SPANS}, batch long").parquet(spans)
    newest = stored.agg(F.max("batch")).first()[0]
    return silences(stored.filter(F.col("batch") == F.lit(newest)).drop("batch"))
