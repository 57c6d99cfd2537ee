"""Tables stored as folders of part files, empty inputs, strict JSON and retraining on new rows."""

import json
import os

import pytest

from haze.operators import history, readings
from haze.session import scratch_path
from haze.sources.tables import read_table
from haze.streaming.publish import publish_batch


@pytest.fixture(scope="module")
def folder_tables(spark, data_root):
    """The smallest tables, each saved as a folder of several part files."""
    small, out = os.path.join(data_root, "sf0.001"), scratch_path(spark, "folder-tables")
    for name in ("messages", "responses"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return small, out


BASE = {"timestamp": 1704067263.5, "pm25": 12.9, "pm10": 20, "co": 0.8, "temperature": -3.5, "humidity": 60,
        "city": "Lund", "country": "SE", "aqi": 42}


@pytest.mark.parametrize("text, field, want", [
    (json.dumps(BASE), "pm25", 12.9), (json.dumps(BASE | {"city": 7}), "city", None),
    (json.dumps(BASE | {"city": {"a": 1}}), "city", None), (json.dumps(BASE | {"pm25": "NaN"}), "pm25", None),
    (json.dumps(BASE) + " more", "pm25", None), (json.dumps(BASE) * 2, "pm25", None),
    (json.dumps(BASE) + "," + json.dumps(BASE), "pm25", None)])
def test_payload_types_are_strict(spark, text, field, want):  # payloads made up for the test
    row = (None, text.encode(), "air_quality", 0, 1, None, 0)
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    assert readings.decode_messages(spark.createDataFrame([row], schema)).first()[field] == want


def test_reply_bodies_are_strict(spark):  # replies made up for the test
    bodies = ['{"data": [{"aqi": 1}]}', '{"data": "[{}]"}', '{"data": [{}]} more', "{}", '{"data": []}', "[1]"]
    rows = [(i, "SE", "Lund", 1.0, 2.0, None, 200, 1, b, None) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "fetch_id long, country string, city string, latitude double, longitude double, "
                                     "fetched_at timestamp, status int, attempts int, body string, error string")
    got = {r["fetch_id"]: r["reject_reason"] for r in history.split_responses(df).collect()}
    assert [got[i] for i in range(6)] == [None, "no_data", "bad_body", "no_data", "empty_data", "bad_body"]


def test_a_replayed_batch_publishes_once(spark, data_root):
    replies = read_table(spark, os.path.join(data_root, "sf0.001"), "responses")
    base = scratch_path(spark, "publish-test")
    for name in ("a-0", "a-0", "a-1"):
        publish_batch(replies, f"{base}/topic", f"{base}/log", name)
    n = history.reply_messages(replies).count()
    assert spark.read.parquet(f"{base}/topic").count() == spark.read.parquet(f"{base}/log").count() == n > 0
