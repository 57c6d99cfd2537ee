import collections
import datetime as dt

import pytest

from haze.functions.aqi import alert_columns
from haze.operators import alerts
from haze.plans import readings as jobs
from tests import brute


def _complete_keyed(data_dir):
    rows = []
    for r in brute.decoded_messages(data_dir).values():
        if brute.complete(r):
            k = brute.location_key(r)
            if k:
                rows.append((k, r))
    return rows


def test_bands_at_the_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (-1, 0, 50, 51, 100, 101, None)], "aqi int")
    got = [tuple(r) for r in df.select(*alert_columns("aqi").values()).collect()]
    assert [g[0] for g in got] == ["Good", "Good", "Good", "Moderate", "Moderate", "Unhealthy",
                                   None]
    assert got[5] == ("Unhealthy", "warning", "Unhealthy Air Quality!")
    assert got[3] == ("Moderate", "info", "Moderate Air Quality")
    assert got[0] == ("Good", "success", "Good Air Quality")
    assert got[6] == (None, None, None)


def test_current_alerts(spark, any_dir):
    latest = {}
    for k, r in _complete_keyed(any_dir):
        o = (r["event_time"], r["partition"], r["offset"])
        if k not in latest or o > latest[k][0]:
            latest[k] = (o, r)
    got = {(r["country"], r["city"]): r for r in jobs.current_alerts(spark, any_dir).collect()}
    assert set(got) == set(latest)
    for k, (o, r) in latest.items():
        g = got[k]
        assert (g["event_time"], g["partition"], g["offset"]) == o
        assert g["aqi"] == r["aqi"] and g["band"] == brute.band(r["aqi"])


@pytest.mark.parametrize("bucket", ["hour", "day"])
def test_alert_changes(spark, any_dir, bucket):
    per_key = collections.defaultdict(list)
    for k, r in _complete_keyed(any_dir):
        per_key[k].append(r)
    expected = set()
    for k, rows in per_key.items():
        rows.sort(key=lambda r: (r["event_time"], r["partition"], r["offset"]))
        prev = None
        for r in rows:
            b = brute.band(r["aqi"])
            if b != prev:
                expected.add((r["partition"], r["offset"], b, prev))
            prev = b
    done = alerts.alert_changes(jobs.require_complete(spark, any_dir), bucket)
    got = {(r["partition"], r["offset"], r["band"], r["previous_band"]) for r in done.collect()}
    assert got == expected


def test_daily_alert_counts(spark, any_dir):
    counts = collections.Counter()
    for k, r in _complete_keyed(any_dir):
        d = r["event_time"].date()
        counts[(k, d, "readings")] += 1
        counts[(k, d, brute.band(r["aqi"]).lower())] += 1
    got = jobs.daily_alert_counts(spark, any_dir).collect()
    assert len(got) == len({(k, d) for k, d, _ in counts})
    for g in got:
        key = ((g["country"], g["city"]), g["date"])
        for c in ("readings", "good", "moderate", "unhealthy"):
            assert g[c] == counts[(*key, c)]
        assert g["good"] + g["moderate"] + g["unhealthy"] == g["readings"]


def test_freshness_and_late_readings(spark, any_dir):
    keyed = _complete_keyed(any_dir)
    newest = max(r["event_time"] for _, r in keyed)
    last = {}
    for k, r in keyed:
        last[k] = max(last.get(k, r["event_time"]), r["event_time"])
    got = {(g["country"], g["city"]): g for g in jobs.location_freshness(spark, any_dir).collect()}
    assert set(got) == set(last)
    for k, t in last.items():
        assert got[k]["last_event_time"] == t
        assert got[k]["lag_seconds"] == pytest.approx((newest - t).total_seconds(), abs=1e-6)
    late = {(r["partition"], r["offset"]) for r in
            brute.decoded_messages(any_dir).values() if brute.complete(r)
            and r["broker_time"] - r["event_time"] > dt.timedelta(seconds=3600)}
    got_late = {(r["partition"], r["offset"]) for r in jobs.late_readings(spark, any_dir).collect()}
    assert got_late == late
