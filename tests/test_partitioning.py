"""Results do not depend on how the stored tables are split into partitions."""

import math

import pytest
from pyspark.sql import functions as F

from haze.operators import alerts, history, readings, training, trends
from haze.sources.tables import read_table


def _plain(v):
    # Sums of doubles may differ in the last bits with the order of addition.
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _rows(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def _readings_jobs():
    def complete(msgs):
        return readings.require_complete(readings.decode_messages(msgs))

    return {
        "decode": lambda m: readings.decode_messages(m),
        "current_alerts": lambda m: alerts.current_alerts(complete(m)),
        "alert_changes": lambda m: alerts.alert_changes(complete(m)),
        "daily_counts": lambda m: alerts.daily_alert_counts(complete(m)),
        "hourly": lambda m: trends.hourly_trend_rollup(readings.decode_messages(m)),
        "dedupe": lambda m: readings.dedupe_redelivered(readings.decode_records(m)),
    }


@pytest.mark.parametrize("name", sorted(_readings_jobs()))
def test_topic_jobs_ignore_partitioning(spark, any_dir, name):
    job = _readings_jobs()[name]
    msgs = read_table(spark, any_dir, "messages")
    base = _rows(job(msgs))
    assert _rows(job(msgs.repartition(11))) == base
    assert _rows(job(msgs.orderBy(F.desc("offset")).coalesce(1))) == base


def test_reply_and_window_jobs_ignore_partitioning(spark, any_dir):
    replies = read_table(spark, any_dir, "responses")

    def merged(r):
        return history.merge_history_series(history.accepted_responses(history.split_responses(r)))

    assert _rows(merged(replies.repartition(7))) == _rows(merged(replies))
    hours = read_table(spark, any_dir, "station_hours")

    def windows(h):
        rows = training.drop_incomplete_training_rows(training.read_training_table(h))
        bounds = training.scaler_bounds(training.fit_minmax(rows))
        return training.make_sequences(training.apply_minmax(rows, bounds), chunk_rows=100)

    assert _rows(windows(hours.repartition(9))) == _rows(windows(hours))
