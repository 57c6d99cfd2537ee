"""Percentiles of the readings topic for days, weeks and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haze.operators import percentiles, readings
from haze.session import scratch_path
from haze.sources.tables import read_table


def pm25_percentiles_by_period(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """PM2.5 percentiles per location and period, answered from the hourly summaries stored in ``table``.

    Without ``table`` they go to a fresh folder under the shared checkpoint root.
    """
    table = table or scratch_path(spark, "hourly-summaries")
    percentiles.hourly_summaries(readings.decode_messages(read_table(spark, data_dir, "messages"))).write.parquet(table)
    return percentiles.percentiles_by_period(spark.read.parquet(table))
