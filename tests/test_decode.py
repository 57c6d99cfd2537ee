import datetime
import math

from pyspark.sql import functions as F

from haze.operators import readings
from haze.plans import readings as jobs
from tests import brute


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_decode_matches_python_json(spark, any_dir):
    expected = brute.decoded_messages(any_dir)
    got = {(r["topic"], r["partition"], r["offset"]): r.asDict()
           for r in jobs.decode_messages(spark, any_dir).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for f in brute.FIELDS9:
            assert _same(got[key][f], row[f]), (key, f, got[key][f], row[f])


def test_require_complete_and_quarantine_partition_the_records(spark, any_dir):
    expected = brute.decoded_messages(any_dir)
    kept = {(r["topic"], r["partition"], r["offset"])
            for r in jobs.require_complete(spark, any_dir).collect()}
    rejected = {(r["topic"], r["partition"], r["offset"]): r
                for r in jobs.quarantine_bad_messages(spark, any_dir).collect()}
    assert kept == {k for k, r in expected.items() if brute.complete(r)}
    assert not kept & set(rejected)
    assert kept | set(rejected) == set(expected)
    for key, r in rejected.items():
        row = expected[key]
        if r["reason"] == "missing_field":
            names = ["timestamp" if f == "event_time" else f for f in brute.FIELDS9
                     if row[f] is None]
            assert r["missing"] == names
        else:
            assert r["missing"] == []


def test_drop_variants_are_nested(spark, any_dir):
    any_missing = {r["offset"] for r in jobs.drop_any_missing(spark, any_dir).collect()}
    complete = {r["offset"] for r in jobs.require_complete(spark, any_dir).collect()}
    measures = {r["offset"] for r in jobs.drop_incomplete_measures(spark, any_dir).collect()}
    assert any_missing <= complete and any_missing <= measures


EDGE = [
    b'{"timestamp": 1704067263.5, "pm25": 12.9, "pm10": 20.1, "co": 0.8, "temperature": -3.5, '
    b'"humidity": 60, "city": "S\xc3\xa3o Paulo", "country": "Brazil", "aqi": 42}',
    b'{"timestamp": 1704067263.5, "pm25": 12.9, "pm10": 20.1, "co": 0.8, "temperature": -3.5, '
    b'"humidity": 60, "city": "X", "country": "Y", "aqi": "42", "extra": 1}',
    b'{"timestamp": 1704067263.5, "pm25": NaN, "aqi": 42.0}',
    b'{"timestamp": 1704067263.5, "pm25": 12',
    b'[{"aqi": 1}]',
    b'\xff\xfe{"aqi": 1}',
    b'',
    None,
]


def test_edge_payloads(spark):
    rows = [(None, v, "air_quality", 0, i, None, 0) for i, v in enumerate(EDGE)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                     "offset long, timestamp timestamp, timestampType int")
    got = {r["offset"]: r for r in readings.decode_messages(df).collect()}
    assert got[0]["pm25"] == 12.9 and got[0]["aqi"] == 42 and got[0]["city"] == "São Paulo"
    assert got[0]["event_time"] == brute.micros_to_ts(1704067263500000)
    assert got[1]["aqi"] is None and got[1]["city"] == "X"
    assert math.isnan(got[2]["pm25"]) and got[2]["aqi"] is None
    for i in range(3, 8):
        assert all(got[i][f] is None for f in brute.FIELDS9), i
    reasons = {r["offset"]: r["reason"] for r in
               readings.quarantine(readings.decode_records(df)).collect()}
    assert reasons == {1: "missing_field", 2: "missing_field", 3: "bad_json", 4: "not_object",
                       5: "bad_utf8", 6: "empty_value", 7: "null_value"}


def test_payload_is_parsed_once(spark, small_dir):
    plan = jobs.require_complete(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_encode_round_trips(spark, any_dir):
    complete = jobs.require_complete(spark, any_dir)
    encoded = readings.encode_readings(complete)
    as_messages = encoded.select(F.lit(None).cast("binary").alias("key"), "value",
                                 F.lit("air_quality").alias("topic"), "partition", "offset",
                                 F.lit(None).cast("timestamp").alias("timestamp"))
    back = {(r["partition"], r["offset"]): r for r in
            readings.decode_messages(as_messages).collect()}
    for r in complete.collect():
        b = back[(r["partition"], r["offset"])]
        for f in brute.FIELDS9:
            assert _same(b[f], r[f]), (f, b[f], r[f])
    nan_value = [v for v in (x["value"] for x in encoded.collect()) if b"NaN" in v]
    assert all(b'"NaN"' not in v for v in nan_value)


def test_dedupe_decodes_after_the_last_shuffle(spark, small_dir):
    plan = jobs.dedupe_redelivered_readings(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # Plans list the last step first.
    assert plan.count("from_json(") == 1 and plan.index("from_json(") < plan.index("Exchange ")
