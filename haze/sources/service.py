"""Fetching location histories from the air-quality history service.

Locations are spread over Spark tasks; each task opens one transport and
fetches its locations one after another, so the number of tasks bounds the
number of concurrent requests the service sees. Every fetch becomes one
envelope row, whether it succeeded or not:

    fetch_id, country, city, latitude, longitude, fetched_at, status,
    attempts, body, error

A location without coordinates is not requested (attempts 0). A reply with
status 429 (rate limited) is retried after a wait, at most ``max_attempts``
requests in all; any other status ends the fetch. A transport error (time-out,
refused connection) ends the fetch with a null status and the error text.

The transport is injected: a factory called once per task returns an object
whose ``get(request)`` takes a dict of the location row (country, city,
latitude, longitude and any extra columns the caller added) and returns
``(status, body)``. Fetches have side effects, so the envelope rows should be
stored once (see :func:`store_fetches`) before anything reads them twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.session import ship_package

ENVELOPE_SCHEMA = ("fetch_id long, country string, city string, latitude double, "
                   "longitude double, fetched_at timestamp, status int, attempts int, "
                   "body string, error string")
ENVELOPE_COLUMNS = ("fetch_id", "country", "city", "latitude", "longitude", "fetched_at",
                    "status", "attempts", "body", "error")
RATE_LIMITED = 429
# Requests per fetch at most, and the wait before a retry after a 429, in seconds.
MAX_ATTEMPTS = 3
RETRY_WAIT_S = 120.0


class Transport(Protocol):
    def get(self, request: dict) -> tuple[int, str | None]: ...


def fetch_one(transport: Transport, request: dict, max_attempts: int, retry_wait_s: float,
              sleep: Callable[[float], None] = time.sleep) -> dict:
    """Fetch one location with bounded retries; returns the envelope fields (no fetch_id)."""
    out = {"status": None, "attempts": 0, "body": None, "error": None}
    if request.get("latitude") is None or request.get("longitude") is None:
        out["error"] = "location could not be resolved"
        out["fetched_at"] = dt.datetime.now(dt.timezone.utc)
        return out
    while out["attempts"] < max_attempts:
        if out["attempts"] > 0:
            sleep(retry_wait_s)
        out["attempts"] += 1
        out["fetched_at"] = dt.datetime.now(dt.timezone.utc)
        try:
            status, body = transport.get(request)
        except Exception as exc:  # a failed request is recorded, not raised
            out.update(status=None, body=None, error=f"{type(exc).__name__}: {exc}")
            break
        out.update(status=int(status), body=body, error=None)
        if status != RATE_LIMITED:
            break
    return out


def fetch_history(locations: DataFrame, make_transport: Callable[[], Transport],
                  max_attempts: int = MAX_ATTEMPTS, retry_wait_s: float = RETRY_WAIT_S,
                  tasks: int | None = None, run_id: str = "") -> DataFrame:
    """Fetch the history of every row of ``locations`` (country, city, latitude, longitude, ...).

    Lazy; evaluating the result performs the requests, so store it once.
    ``tasks`` is the number of fetching tasks, by default one per core. ``fetch_id`` is a
    hash of ``run_id`` and the location, the same on a task retry.
    """
    ship_package(locations.sparkSession)
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    requests = locations.withColumn(
        "fetch_id", F.xxhash64(F.lit(run_id), F.col("country"), F.col("city")))
    tasks = tasks or locations.sparkSession.sparkContext.defaultParallelism
    requests = requests.repartition(tasks, "fetch_id")
    extra = [c for c in requests.columns if c not in ENVELOPE_COLUMNS]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for pdf in frames:
            rows = []
            for rec in pdf.to_dict("records"):
                request = {k: (None if _missing(v) else v) for k, v in rec.items()}
                got = fetch_one(transport, request, max_attempts, retry_wait_s)
                rows.append({"fetch_id": request["fetch_id"], "country": request["country"],
                             "city": request["city"], "latitude": request.get("latitude"),
                             "longitude": request.get("longitude"), **got})
            yield pd.DataFrame(rows, columns=list(ENVELOPE_COLUMNS))

    return requests.select("fetch_id", "country", "city", "latitude", "longitude", *extra) \
        .mapInPandas(run, ENVELOPE_SCHEMA)


def _missing(v) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def store_fetches(envelopes: DataFrame, path: str) -> DataFrame:
    """Write envelope rows once (appending) and return the stored rows."""
    envelopes.write.mode("append").parquet(path)
    return envelopes.sparkSession.read.parquet(path)


class HttpTransport:
    """GET requests to the history service with the standard library.

    ``url`` is a template formatted with the request's fields, e.g.
    ``https://host/history?lat={latitude}&lon={longitude}&key=...``; the
    caller supplies host, path and credentials. Each request has a time-out.
    """

    def __init__(self, url: str, timeout_s: float = 10.0, headers: dict[str, str] | None = None):
        self.url = url
        self.timeout_s = timeout_s
        self.headers = headers or {}

    def get(self, request: dict) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request

        req = urllib.request.Request(self.url.format(**request), headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
