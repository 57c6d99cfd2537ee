import json

import pytest
from pyspark.sql import functions as F

from haze.operators import history
from haze.session import scratch_path
from haze.streaming.monitor import monitor_locations
from haze.streaming.publish import publish_batch

RECORD = {"ts": 1774915200, "aqi": 120, "pm25": 40.5, "pm10": 50, "co": 0.5, "temperature": 20.0, "humidity": 60}
# Replies made up for the test, by city: the answers to successive requests.
REPLIES = {
    "full": [(200, json.dumps({"data": [RECORD, {}]}))],
    "not a number": [(200, json.dumps({"data": [RECORD | {"co": float("nan")}]}))],
    "as text": [(429, "slow down"), (200, json.dumps({"data": [RECORD | {"pm25": "NaN", "co": "12.5"}]}))],
    "text record": [(200, json.dumps({"data": [json.dumps(RECORD)]}))],
    "busy": [(429, "slow down")] * 5,
    "empty": [(200, json.dumps({"data": []}))],
    "silent": [],
}


class Service:
    def __init__(self):
        self.left = {city: list(replies) for city, replies in REPLIES.items()}

    def get(self, request):
        if not self.left[request["city"]]:
            raise TimeoutError
        return self.left[request["city"]].pop(0)


def test_each_location_tells_how_far_it_came(spark):
    places = [("xx", city, 1.0, 2.0) for city in REPLIES] + [("xx", "unknown", None, None)]
    requests = spark.createDataFrame(places, "country string, city string, latitude double, longitude double")
    out = monitor_locations(requests, Service, scratch_path(spark, "monitor-test"), retry_wait_s=0.0)
    got = {r["city"]: r for r in out.collect()}
    assert len(got) == len(places)
    assert {c: r["reject_reason"] for c, r in got.items()} == {
        "full": None, "not a number": None, "as text": None, "text record": None, "busy": "http_429", "empty": "empty_data",
        "silent": "no_reply", "unknown": "unresolved"}
    assert {c for c, r in got.items() if r["stored"]} == {"full", "not a number"}
    assert (got["full"]["pm25"], got["full"]["aqi"], got["full"]["band"]) == (40.5, 120, "Unhealthy")
    assert got["not a number"]["co"] != got["not a number"]["co"]
    assert (got["as text"]["pm25"], got["as text"]["co"], got["as text"]["pm10"]) == (None, None, 50.0)
    assert got["text record"]["aqi"] is None and got["busy"]["band"] is None


def test_a_record_sent_as_text_has_no_fields(spark):
    body = json.dumps({"data": [json.dumps(RECORD), RECORD | {"pm25": "Infinity"}, 7, None]})
    reply = spark.createDataFrame([(1, "c", "t", 1.0, 2.0, 200, 1, body, None)], "fetch_id long, country string, city string, "
                                  "latitude double, longitude double, status int, attempts int, body string, error string")
    rows = history.explode_history(history.accepted_responses(history.split_responses(
        reply.withColumn("fetched_at", F.current_timestamp())))).orderBy("pos").collect()
    assert [(r["aqi"], r["pm25"], len(r["present"])) for r in rows] == [(None, None, 0), (120, None, 7), (None, None, 0), (None, None, 0)]


def test_a_failed_send_fails_the_batch(spark):
    body = json.dumps({"data": [RECORD]})
    reply = spark.createDataFrame([(1, "c", "t", 1.0, 2.0, 200, 1, body, None)], "fetch_id long, country string, city string, "
                                  "latitude double, longitude double, status int, attempts int, body string, error string")
    log = scratch_path(spark, "publish-log-test")
    with pytest.raises(Exception):  # there is no broker, or no connector for one
        publish_batch(reply.withColumn("fetched_at", F.current_timestamp()), "localhost:1", log, "first",
                      {"kafka.max.block.ms": "100", "kafka.delivery.timeout.ms": "200", "kafka.request.timeout.ms": "100"})
    with pytest.raises(Exception):
        spark.read.parquet(log)
