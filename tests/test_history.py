import datetime as dt
import math

import pytest

from haze.operators import history
from haze.plans import history as jobs
from tests import brute


def test_split_reasons(spark, any_dir):
    expected = brute.replies(any_dir)
    got = {r["fetch_id"]: r for r in jobs.split_responses(spark, any_dir).collect()}
    assert set(got) == set(expected)
    for fid, r in expected.items():
        assert got[fid]["reject_reason"] == r["reject_reason"], fid
        assert got[fid]["accepted"] == (r["reject_reason"] is None)


def test_split_reason_cases(spark):
    body = '{"data": [{"aqi": 1}]}'
    rows = [(1, None, 1.0, 200, body), (2, 1.0, 1.0, None, None), (3, 1.0, 1.0, 500, "oops"),
            (4, 1.0, 1.0, 200, "{}"), (5, 1.0, 1.0, 200, '{"data": []}'),
            (6, 1.0, 1.0, 200, '{"data": [{"aq'), (7, 1.0, 1.0, 200, '{"data": 3}'),
            (8, 1.0, 1.0, 200, body)]
    df = spark.createDataFrame(
        [(f, "C", "c", lat, lon, None, st, 1, b, None) for f, lat, lon, st, b in rows],
        "fetch_id long, country string, city string, latitude double, longitude double, "
        "fetched_at timestamp, status int, attempts int, body string, error string")
    got = {r["fetch_id"]: r["reject_reason"] for r in history.split_responses(df).collect()}
    assert got == {1: "unresolved", 2: "no_reply", 3: "http_500", 4: "no_data", 5: "empty_data",
                   6: "bad_body", 7: "no_data", 8: None}


def _same(a, b):
    return (a is None and b is None) or a == b or (
        isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def test_explode_history(spark, any_dir):
    expected = {}
    for fid, r in brute.replies(any_dir).items():
        if r["reject_reason"] is None:
            for rec in r["records"]:
                expected[(fid, rec["pos"])] = rec
    got = {(g["fetch_id"], g["pos"]): g for g in jobs.explode_history(spark, any_dir).collect()}
    assert set(got) == set(expected)
    for key, rec in expected.items():
        for f in ("record_time", "aqi", "pm25", "pm10", "co", "temperature", "humidity", "present"):
            assert _same(got[key][f], rec[f]), (key, f)


def _mean(vals, default=None):
    vals = [v for v in vals if brute.present(v)]
    return sum(vals) / len(vals) if vals else default


def test_dashboard_queries(spark, any_dir):
    current = brute.current_replies(any_dir)
    means = {(g["country"], g["city"]): g for g in jobs.feature_means(spark, any_dir).collect()}
    summary = {(g["country"], g["city"]): g for g in jobs.location_summary(spark, any_dir).collect()}
    alerts = {(g["country"], g["city"]): g for g in
              jobs.current_alert_from_history(spark, any_dir).collect()}
    dash = {(g["country"], g["city"]): g for g in jobs.location_dashboard(spark, any_dir).collect()}
    assert set(summary) == set(alerts) == set(dash) == set(current)
    for k, r in current.items():
        recs = r["records"]
        pm10 = _mean([x["pm10"] for x in recs])
        co = _mean([x["co"] for x in recs])
        if pm10 is None or co is None:
            assert k not in means
            assert dash[k]["pm10_mean"] is None
        else:
            m = means[k]
            assert m["fetch_id"] == r["fetch_id"]
            assert m["pm10_mean"] == pytest.approx(pm10) and m["co_mean"] == pytest.approx(co)
            assert m["temperature_mean"] == pytest.approx(
                _mean([x["temperature"] for x in recs], 20.0))
            assert m["humidity_mean"] == pytest.approx(_mean([x["humidity"] for x in recs], 50.0))
            assert dash[k]["humidity_mean"] == pytest.approx(m["humidity_mean"])
        s = summary[k]
        assert s["records"] == len(recs) and s["fetch_id"] == r["fetch_id"]
        assert s["newest_time"] == recs[0]["record_time"]
        assert s["oldest_time"] == recs[-1]["record_time"]
        assert alerts[k]["aqi"] == recs[0]["aqi"]
        assert alerts[k]["band"] == brute.band(recs[0]["aqi"])
        def has(name, recs=recs):
            return any(name in x["present"] for x in recs)
        assert dash[k]["can_forecast"] == (has("pm10") and has("co"))
    preview = jobs.preview_history(spark, any_dir).collect()
    assert len(preview) == sum(min(5, len(r["records"])) for r in current.values())
    series = jobs.aqi_series(spark, any_dir).collect()
    assert len(series) == sum(len(r["records"]) for r in current.values())


def test_feature_means_defaults(spark):
    rows = [(1, "C", "c", 1.0, 1.0, None, 200, 1,
             '{"data": [{"pm10": 10, "co": 1}, {"pm10": null, "co": NaN}, {"pm10": 30, "co": 2}]}',
             None)]
    df = spark.createDataFrame(rows, "fetch_id long, country string, city string, "
                               "latitude double, longitude double, fetched_at timestamp, "
                               "status int, attempts int, body string, error string")
    current = history.current_responses(history.accepted_responses(history.split_responses(df)))
    m = history.feature_means(current).first()
    assert (m["pm10_mean"], m["co_mean"], m["temperature_mean"], m["humidity_mean"]) == (
        20.0, 1.5, 20.0, 50.0)


def test_merge_history_series(spark, any_dir):
    best = {}
    for fid, r in brute.replies(any_dir).items():
        k = brute.location_key(r)
        if r["reject_reason"] is not None or not k:
            continue
        for rec in r["records"]:
            if rec["record_time"] is None:
                continue
            rank = (r["fetched_at"], fid, -rec["pos"])
            key = (k, rec["record_time"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, fid, rec)
    got = {((g["country"], g["city"]), g["record_time"]): g for g in
           jobs.merge_history_series(spark, any_dir).collect()}
    assert set(got) == set(best)
    for key, (_, fid, rec) in best.items():
        assert got[key]["fetch_id"] == fid and got[key]["pos"] == rec["pos"]


def test_check_columns_and_outcomes(spark, any_dir):
    reps = brute.replies(any_dir)
    flags = {g["fetch_id"]: g for g in jobs.check_columns(spark, any_dir).collect()}
    accepted = {f: r for f, r in reps.items() if r["reject_reason"] is None}
    assert set(flags) == set(accepted)
    for f, r in accepted.items():
        def has(name, r=r):
            return any(name in x["present"] for x in r["records"])
        assert flags[f]["has_pm10"] == has("pm10") and flags[f]["has_aqi"] == has("aqi")
        assert flags[f]["can_forecast"] == (has("pm10") and has("co"))
    outcomes = jobs.fetch_outcomes(spark, any_dir).collect()
    for g in outcomes:
        assert g["accepted"] + g["unresolved"] + g["no_reply"] + g["http_error"] + \
            g["bad_reply"] == g["fetches"]
    keyed = [r for r in reps.values() if brute.location_key(r)]
    assert sum(g["fetches"] for g in outcomes) == len(keyed)
    assert sum(g["attempts"] for g in outcomes) == sum(r["attempts"] for r in keyed)


REPLY = ("fetch_id long, country string, city string, latitude double, longitude double, "
         "fetched_at timestamp, status int, attempts int, body string, error string")


def test_bodies_are_parsed_once(spark):
    accepted = history.accepted_responses(history.split_responses(spark.createDataFrame([], REPLY)))
    plan = history.series_rows(accepted)._jdf.queryExecution().optimizedPlan().toString()
    # The body's keys, its list as texts and as typed values, and each record's AQI.
    assert plan.count("from_json(") == 4


def test_series_of_odd_replies(spark):
    # Made-up replies: blank and missing places, a fetch stored twice, bodies that are no reply.
    hour = dt.datetime(2024, 1, 1)
    good = '{"data": [null, 7, {"ts": "0"}, {"ts": 3600, "aqi": 5, "pm25": NaN, "co": "1"}, {"ts": 3600, "aqi": 6}]}'
    cases = [(1, "In", " Delhi", 200, good), (1, "In", " Delhi", 200, good), (2, None, "delhi", 200, good),
             (3, "in", " \t", 200, good), (4, "in", "delhi", 500, good), (5, "in", "delhi", 200, None),
             (6, "in", "delhi", 200, good + " {}"), (7, "in", "delhi", None, good), (8, "in", "delhi", 200, "[]")]
    df = spark.createDataFrame([(f, country, city, 1.0, 1.0, hour, status, 1, body, None)
                                for f, country, city, status, body in cases], REPLY)
    split = history.split_responses(df)
    assert {r["fetch_id"]: r["reject_reason"] for r in split.collect()} == {
        1: None, 2: None, 3: None, 4: "http_500", 5: "bad_body", 6: "bad_body", 7: "no_reply", 8: "bad_body"}
    accepted = history.accepted_responses(split)
    assert history.explode_history(accepted).count() == 15
    [row] = history.merge_history_series(accepted).collect()
    assert (row["country"], row["city"], row["fetch_id"], row["pos"], row["aqi"], row["co"]) == ("in", "delhi", 1, 3, 5, None)
    assert row["record_time"] == dt.datetime(1970, 1, 1, 1) and math.isnan(row["pm25"])
    assert history.merge_history_series(accepted.filter("fetch_id > 1")).count() == 0
