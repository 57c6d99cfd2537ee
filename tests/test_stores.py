"""Sinks and stores: keyed upserts, the line-protocol sender, the JDBC log, history fetching."""

import datetime as dt
import glob
import os
import uuid

import pytest
from haze.session import scratch_path
from haze.sources import  service

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _points(spark, rows):
    schema = ("measurement string, city string, country string, pm25 long, pm10 long, co double, "
              "temperature double, humidity double, aqi long, time_ns long, seq long")
    return spark.createDataFrame(rows, schema)


def _p(city, pm25, time_ns, seq):
    return ("air_quality_data", city, "X", pm25, 1, 0.5, 1.0, 2.0, 3, time_ns, seq)


def _parse_line(line):
    """Split one line of line protocol into (measurement, tags, fields, time)."""
    parts, cur, esc = [], "", False
    for ch in line:
        if esc:
            cur += ch
            esc = False
        elif ch == "\\":
            esc = True
        elif ch == " ":
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    head, fields, time_ns = parts
    return head, fields, int(time_ns)


class Scripted:
    """A made-up service for the test: answers from a fixed list, then repeats the last answer."""

    def __init__(self, answers):
        self.answers = list(answers)
        self.calls = 0

    def get(self, request):
        answer = self.answers[min(self.calls, len(self.answers) - 1)]
        self.calls += 1
        if isinstance(answer, Exception):
            raise answer
        return answer


@pytest.mark.parametrize("answers, cap, expected", [
    ([(429, "slow"), (429, "slow"), (200, "{}")], 3, (200, 3, "{}", None)),
    ([(429, "slow")], 2, (429, 2, "slow", None)),
    ([(404, "nope")], 3, (404, 1, "nope", None)),
    ([TimeoutError("late")], 3, (None, 1, None, "TimeoutError: late")),
])
def test_fetch_retries_only_on_rate_limit(answers, cap, expected):
    waits = []
    got = service.fetch_one(Scripted(answers), {"latitude": 1.0, "longitude": 2.0}, cap, 5.0,
                            sleep=waits.append)
    assert (got["status"], got["attempts"], got["body"], got["error"]) == expected
    assert waits == [5.0] * (expected[1] - 1)


def test_fetch_without_coordinates_makes_no_request():
    transport = Scripted([(200, "{}")])
    got = service.fetch_one(transport, {"latitude": None, "longitude": 2.0}, 3, 0.0)
    assert got["attempts"] == 0 and got["status"] is None and transport.calls == 0


class EchoService:
    """A made-up service for the test: a one-record reply naming the request's coordinates."""

    def get(self, request):
        if request["city"] == "busy":
            return 429, "rate limited"
        return 200, '{"data": [{"aqi": %d}]}' % int(request["latitude"])


def test_fetch_history_runs_in_tasks(spark):
    locs = spark.createDataFrame(
        [("x", "a", 1.0, 1.0), ("x", "busy", 2.0, 2.0), ("x", "lost", None, None)],
        "country string, city string, latitude double, longitude double")
    out = scratch_path(spark, "test-fetch")
    rows = {r["city"]: r for r in service.store_fetches(
        service.fetch_history(locs, EchoService, max_attempts=2, retry_wait_s=0.0, tasks=2), out
    ).collect()}
    assert (rows["a"]["status"], rows["a"]["attempts"], rows["a"]["body"]) == (
        200, 1, '{"data": [{"aqi": 1}]}')
    assert (rows["busy"]["status"], rows["busy"]["attempts"]) == (429, 2)
    assert (rows["lost"]["status"], rows["lost"]["attempts"]) == (None, 0)
    assert len({r["fetch_id"] for r in rows.values()}) == 3
