"""Jobs over stored history replies (table ``responses``) and the place tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.operators import history, locations, points, readings
from haze.session import scratch_path
from haze.sources import service, store
from haze.sources.tables import read_table

HISTORY_COLUMNS = ("fetch_id", "country", "city", "pos", "record_time", "aqi", "pm25", "pm10",
                   "co", "temperature", "humidity", "present")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.split_responses(read_table(spark, data_dir, "responses"))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.accepted_responses(_split(spark, data_dir))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_responses(_accepted(spark, data_dir))


SPLIT_COLUMNS = ("fetch_id", "country", "city", "fetched_at", "accepted", "reject_reason")


def split_responses(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sort fetches into accepted and rejected, writing them as two outputs.

    One pass writes ``<out>/outcome=accepted`` (with each reply's list of
    records, for the later steps) and ``<out>/outcome=rejected`` (with the
    reason). Without ``out`` a fresh folder under the shared checkpoint root
    is used. Returns the sorted fetches, read back from both outputs.
    """
    out = out or scratch_path(spark, "split-responses")
    history.write_split(_split(spark, data_dir), out)
    return spark.read.parquet(out).select(*SPLIT_COLUMNS)


def explode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.explode_history(_accepted(spark, data_dir)).select(*HISTORY_COLUMNS)


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.attach_coordinates(history.explode_history(_accepted(spark, data_dir)))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.check_columns(_accepted(spark, data_dir))


def head_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.head_readings(_accepted(spark, data_dir))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.fetch_outcomes(_split(spark, data_dir))


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.feature_means(_current(spark, data_dir))


def current_alert_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_alert_from_history(_current(spark, data_dir))


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.location_summary(_current(spark, data_dir))


def preview_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.preview_history(_current(spark, data_dir))


def aqi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.aqi_series(_current(spark, data_dir))


def location_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.location_dashboard(_current(spark, data_dir))


def merge_history_series(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge all accepted replies into the stored hourly series table and return it.

    Each location and hour keeps the record of the newest fetch holding it;
    the table is partitioned by UTC date of the hour and only the dates the
    replies touch are rewritten. Without ``table`` a fresh table is made under
    the shared checkpoint root.
    """
    table = table or scratch_path(spark, "history-series")
    accepted = _accepted(spark, data_dir)
    history.upsert_series(spark, table, accepted)
    return store.read_stored(spark, table, history.series_rows(accepted).schema).select(*history.SERIES_COLUMNS)


def catalog_requests(spark: SparkSession, data_dir: str, catalog: str | None = None) -> DataFrame:
    """The locations to fetch: every catalogued location (or one catalogue's), with coordinates.

    Names are key text; coordinates come from the gazetteer and are null for
    a location it does not know or places ambiguously.
    """
    listed = locations.catalog_locations(read_table(spark, data_dir, "catalogs"), catalog)
    return locations.geocode(listed.select("country", "city"),
                             read_table(spark, data_dir, "gazetteer")).drop("matches")


def fetch_history(spark: SparkSession, data_dir: str, make_transport, out: str | None = None,
                  catalog: str | None = None, max_attempts: int = service.MAX_ATTEMPTS,
                  retry_wait_s: float = service.RETRY_WAIT_S, tasks: int | None = None) -> DataFrame:
    """Fetch every catalogued location's history once and store the envelope rows.

    ``make_transport`` builds the client of the history service in each task.
    Without ``out`` the rows go to a fresh folder under the shared checkpoint root.
    """
    out = out or scratch_path(spark, "responses")
    fetched = service.fetch_history(catalog_requests(spark, data_dir, catalog), make_transport,
                                    max_attempts, retry_wait_s, tasks, run_id=out)
    return service.store_fetches(fetched, out)


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.geocode(read_table(spark, data_dir, "responses"),
                             read_table(spark, data_dir, "gazetteer"))


def catalog_gazetteer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.catalog_gazetteer_gaps(read_table(spark, data_dir, "catalogs"),
                                            read_table(spark, data_dir, "gazetteer"))


def end_to_end_points_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies → reading messages → decode → completeness check → points, in one run."""
    msgs = history.reply_messages(read_table(spark, data_dir, "responses"))
    as_records = msgs.select("fetch_id", "key", "value", "topic",
                             F.lit(0).alias("partition"), F.col("fetch_id").alias("offset"),
                             F.lit(None).cast("timestamp").alias("timestamp"))
    decoded = readings.require_complete(readings.decode_stream(as_records))
    pts = points.to_points(decoded, carry=("offset",))
    return pts.withColumnRenamed("offset", "fetch_id")
