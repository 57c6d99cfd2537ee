"""Brute-force Python versions of the jobs' rules, for checking Spark results.

They read the Parquet tables with pyarrow and apply each rule row by row in
plain Python, with no shared code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import unicodedata

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1)
NUM_FIELDS = ("timestamp", "pm25", "pm10", "co", "temperature", "humidity")


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def table(data_dir: str, name: str) -> list[dict]:
    """Rows of a table; timestamps as naive UTC datetimes, as Spark returns them."""
    rows = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


def _num(o, k):
    x = o.get(k)
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    return float(x)


def _int(o, k):
    x = o.get(k)
    if isinstance(x, bool) or not isinstance(x, int) or not (-2**31 <= x < 2**31):
        return None
    return x


def _str(o, k):
    x = o.get(k)
    return x if isinstance(x, str) else None


def parse_object(value: bytes | None):
    if value is None or len(value) == 0:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def micros_to_ts(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


def decode(value: bytes | None) -> dict:
    obj = parse_object(value) or {}
    ts = _num(obj, "timestamp")
    event_time = None
    if ts is not None and math.isfinite(ts):
        event_time = micros_to_ts(math.floor(ts * 1e6 + 0.5))
    row = {"event_time": event_time}
    for k in NUM_FIELDS[1:]:
        row[k] = _num(obj, k)
    row["city"] = _str(obj, "city")
    row["country"] = _str(obj, "country")
    row["aqi"] = _int(obj, "aqi")
    return row


def decoded_messages(data_dir: str) -> dict[tuple, dict]:
    """{(topic, partition, offset): decoded row with broker_time and value}."""
    out = {}
    for r in table(data_dir, "messages"):
        key = (r["topic"], r["partition"], r["offset"])
        if key in out:
            continue
        row = decode(r["value"])
        row.update(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                   broker_time=r["timestamp"], value=r["value"])
        out[key] = row
    return out


FIELDS9 = ("event_time", "pm25", "pm10", "co", "temperature", "humidity", "city", "country", "aqi")


def complete(row: dict) -> bool:
    return all(row[k] is not None for k in FIELDS9)


def key_text(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s.strip()).lower()


def location_key(row: dict):
    c, ci = key_text(row.get("country")), key_text(row.get("city"))
    if not c or not ci:
        return None
    return (c, ci)


def band(aqi):
    if aqi is None:
        return None
    if aqi > 100:
        return "Unhealthy"
    if aqi > 50:
        return "Moderate"
    return "Good"


def present(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))


def split_reply(r: dict):
    """(reject_reason, data list or None) of one stored fetch."""
    if r["latitude"] is None or r["longitude"] is None:
        return "unresolved", None
    if r["status"] is None:
        return "no_reply", None
    if r["status"] != 200:
        return f"http_{r['status']}", None
    body = r["body"]
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "bad_body", None
    data = obj.get("data")
    if not isinstance(data, list):
        return "no_data", None
    if not data:
        return "empty_data", None
    return None, data


def record(item) -> dict:
    obj = item if isinstance(item, dict) else {}
    ts = _num(obj, "ts")
    rt = micros_to_ts(math.floor(ts * 1e6 + 0.5)) if ts is not None and math.isfinite(ts) else None
    out = {"record_time": rt, "aqi": _int(obj, "aqi")}
    for k in ("pm25", "pm10", "co", "temperature", "humidity"):
        out[k] = _num(obj, k)
    out["present"] = sorted(obj.keys())
    return out


def replies(data_dir: str) -> dict[int, dict]:
    """{fetch_id: stored fetch with reject_reason and parsed records}."""
    out = {}
    for r in table(data_dir, "responses"):
        if r["fetch_id"] in out:
            continue
        reason, data = split_reply(r)
        r = dict(r, reject_reason=reason,
                 records=[dict(record(x), pos=i) for i, x in enumerate(data or [])])
        out[r["fetch_id"]] = r
    return out


def current_replies(data_dir: str) -> dict[tuple, dict]:
    best = {}
    for r in replies(data_dir).values():
        k = location_key(r)
        if r["reject_reason"] is None and k:
            if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k]["fetched_at"],
                                                                     best[k]["fetch_id"]):
                best[k] = r
    return best
