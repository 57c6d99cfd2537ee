"""Jobs over the readings topic dump (table ``messages``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.operators import alerts, locations, points, readings, trends
from haze.session import checkpoint_root, scratch_path
from haze.sources import jdbc, linestore, store
from haze.sources.quarantine import write_quarantine
from haze.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str, raw: bool = True) -> DataFrame:
    return readings.decode_records(read_table(spark, data_dir, "messages"), raw)


def _complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.require_complete(_records(spark, data_dir, raw=False))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.decode_messages(read_table(spark, data_dir, "messages"))


def require_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.require_complete(decode_messages(spark, data_dir))


def drop_incomplete_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.drop_incomplete_measures(decode_messages(spark, data_dir))


def drop_any_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.drop_any_missing(decode_messages(spark, data_dir))


def classify_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.classify_aqi(decode_messages(spark, data_dir))


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.current_alerts(require_complete(spark, data_dir))


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_changes(require_complete(spark, data_dir))


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.daily_alert_counts(require_complete(spark, data_dir))


def location_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.location_freshness(_complete_records(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.late_readings(_complete_records(spark, data_dir))


def dedupe_redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.dedupe_redelivered(readings.sent_records(read_table(spark, data_dir, "messages")))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.encode_readings(require_complete(spark, data_dir))


def hourly_trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hourly_trend_rollup(decode_messages(spark, data_dir))


def daily_trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_trend_rollup(decode_messages(spark, data_dir))


def pm25_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.pm25_percentiles(decode_messages(spark, data_dir))


def distinct_locations_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.distinct_locations_per_day(decode_messages(spark, data_dir))


def worst_locations_by_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.worst_locations_by_pm25(require_complete(spark, data_dir))


def select_catalog_locations(spark: SparkSession, data_dir: str, catalog: str = "producer",
                             country: str | None = None) -> DataFrame:
    return locations.select_catalog_locations(
        require_complete(spark, data_dir), read_table(spark, data_dir, "catalogs"),
        catalog, country)


def to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.to_points(require_complete(spark, data_dir))


def export_line_protocol(spark: SparkSession, data_dir: str, make_writer=None,
                         batch_size: int = linestore.DEFAULT_BATCH) -> DataFrame:
    """Render every point as line protocol and send the lines to a store in batches.

    ``make_writer`` opens the store's client in each task. Without it the lines
    are written as text files to a fresh folder under the shared checkpoint root.
    """
    checkpoint_root(spark)
    # Rendered once and stored, so sending and returning the lines decode the topic once.
    lines = points.line_protocol(to_points(spark, data_dir)).checkpoint()
    if make_writer:
        linestore.send_all(lines, make_writer, batch_size)
    else:
        lines.select("line").filter("line is not null").write.text(scratch_path(spark, "line-store"))
    return lines


# Broker order of the topic's records: the order in which a store receives their points.
BROKER_ORDER = ("broker_time", "partition", "offset")


def upsert_points_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the topic's points into a point store and return the store's final state.

    Of points with the same identity the last in broker order stays, and it
    replaces a stored one. Only the dates that the topic touches are rewritten.
    Without ``store_path`` a fresh store is made under the shared checkpoint root.
    """
    store_path = store_path or scratch_path(spark, "point-store")
    pts = points.to_points(_complete_records(spark, data_dir), carry=BROKER_ORDER)
    points.merge_into_store(spark, store_path, pts, BROKER_ORDER)
    return store.read_stored(spark, store_path, points.with_point_date(pts).schema).select(*points.POINT_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records with their first failure reason, stored in a quarantine table."""
    path = scratch_path(spark, "quarantine")
    rejected = readings.quarantine(_records(spark, data_dir))
    write_quarantine(rejected, path)
    return store.read_stored(spark, path, rejected.schema).select("topic", "partition", "offset", "broker_time",
                                           "reason", "missing", "value")


def append_aqi_log(spark: SparkSession, data_dir: str, url: str | None = None,
                   table: str = "air_quality") -> DataFrame:
    """Append the AQI log rows of all complete readings to a relational table.

    Without ``url`` the rows go to a fresh in-memory Derby database inside
    this Spark process, which only a local session can see.
    """
    if url is None:
        url = f"jdbc:derby:memory:aqi_{uuid.uuid4().hex[:12]};create=true"
    return jdbc.append_aqi_log(require_complete(spark, data_dir), url, table)
