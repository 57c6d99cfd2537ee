"""Jobs over everything collected: the hourly archive, unhealthy spells, daily forecasts, topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haze.functions.times import utc_date
from haze.operators import archive, health, next_day
from haze.plans.history import merge_history_series
from haze.plans.readings import daily_trend_rollup, hourly_trend_rollup
from haze.session import scratch_path
from haze.sources.tables import read_table
from haze.sources.topic import read_topic


def build_hourly_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store one hourly series per location, partitioned by UTC date, and return it.

    Without ``out`` it goes to a fresh folder under the shared checkpoint root.
    """
    out = out or scratch_path(spark, "hourly-archive")
    hours = archive.hourly_archive(hourly_trend_rollup(spark, data_dir), merge_history_series(spark, data_dir))
    dated = hours.withColumn("date", utc_date(hours["hour"]))
    dated.repartition("date").write.partitionBy("date").parquet(out)
    return spark.read.schema(dated.schema).parquet(out).select(*hours.columns)


def unhealthy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.unhealthy_spells(build_hourly_archive(spark, data_dir))


def forecast_next_day_pm25(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit the next-day model, store it, and forecast with the stored copy.

    Returns the held-out windows and each location's newest one. Windows and
    model go to ``out``, or to a fresh folder under the shared checkpoint root.
    """
    out = out or scratch_path(spark, "next-day")
    windows = next_day.daily_windows(daily_trend_rollup(spark, data_dir))
    windows.write.parquet(f"{out}/windows")
    windows = spark.read.schema(windows.schema).parquet(f"{out}/windows")
    model = next_day.fit(windows)
    asked = windows.filter("split is null or split = 'test'")
    if model is None:
        return next_day.forecast(asked.limit(0), next_day.NextDayModel([0.0], [0.0] * 4, [0.0] * 4))
    next_day.save(spark, model, f"{out}/model")
    return next_day.forecast(asked, next_day.load(spark, f"{out}/model"))


def topic_health(spark: SparkSession, data_dir: str, broker: str | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Health of every topic partition, from the stored dump or, with ``broker``, from the topic itself.

    ``options`` are connection options of the broker, such as its security settings.
    """
    messages = read_topic(spark, broker, "kafka", options=options) if broker else read_table(spark, data_dir, "messages")
    return health.topic_health(messages)
