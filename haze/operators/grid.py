"""Station records on an unbroken hourly grid, for windows without time gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haze.functions.numeric import present
from haze.operators.training import FEATURES, SEQ_LEN, TARGET

CARRY_HOURS = 3


def regular_hours(rows: DataFrame, carry_hours: int = CARRY_HOURS, seq_len: int = SEQ_LEN) -> DataFrame:
    """One row per station and hour from its first record to its last.

    Each feature is the station's latest value from that hour or up to
    ``carry_hours`` earlier, else null; null and NaN are no values. ``carried``
    names the features taken from an earlier hour. ``labels_window`` tells
    whether the hour's own PM2.5 can label the ``seq_len`` hours before it: all
    of them have every feature. CO may lack at stations that never measured it,
    as it is simulated there.

    Of several records of an hour the one with the greatest row_no counts.
    Records without a station or time are left out. Records are reduced to one
    an hour before a station's hours meet in one task, so their number is
    bounded by the time that the table spans.
    """
    record = F.max_by(F.struct(*(F.when(present(F.col(f)), F.col(f)).alias(f) for f in FEATURES)), "row_no")
    hours = (rows.filter(F.col("station").isNotNull() & F.col("event_time").isNotNull())
             .groupBy("station", "event_time").agg(record.alias("own"), F.bool_or(present(F.col("co"))).alias("has_co")))
    station = Window.partitionBy("station")
    by_time = station.orderBy("event_time")
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.coalesce(F.lead("event_time").over(by_time) - hour, "event_time")
    grid = (hours.select("station", "own", F.bool_or("has_co").over(station).alias("has_co"),
                         F.col("event_time").alias("recorded"), last.alias("last"))
            .select("station", "own", "has_co", "recorded", F.explode(F.sequence("recorded", "last", hour)).alias("event_time"))
            .withColumn("own", F.when(F.col("event_time") == F.col("recorded"), F.col("own"))))
    recent = by_time.rowsBetween(-carry_hours, 0)
    filled = grid.select("station", "event_time", "own", "has_co", *(
        F.last(F.col("own")[f], ignorenulls=True).over(recent).alias(f) for f in FEATURES))
    complete = F.lit(True)
    for f in FEATURES:
        complete &= F.col(f).isNotNull() | (~F.col("has_co") if f == "co" else F.lit(False))
    before = F.count_if(complete).over(by_time.rowsBetween(-seq_len, -1))
    carried = F.array_compact(F.array(*(
        F.when(F.col(f).isNotNull() & F.col("own")[f].isNull(), F.lit(f)) for f in FEATURES)))
    return filled.select("station", "event_time", *FEATURES, carried.alias("carried"),
                         (F.col("own")[TARGET].isNotNull() & (before == seq_len)).alias("labels_window"))
