"""The forecaster: gradients, early stopping, accuracy on a periodic series, storage, scoring."""

import datetime as dt
import math

import numpy as np
import pytest
from haze.operators import linear

T0 = dt.datetime(2025, 1, 1)


def _periodic_rows(spark, stations=2, hours=600):
    """Made-up hourly rows: pm25 = 60 + 40 sin(2 pi t / 24), other features slowly varying."""
    rows, row_no = [], 0
    for s in range(stations):
        for t in range(hours):
            pm = 60 + 40 * math.sin(2 * math.pi * (t + 5 * s) / 24)
            rows.append((row_no, f"st{s}", T0 + dt.timedelta(hours=t),
                         None, 10.0 + t % 7, 50.0 + t % 5, pm))
            row_no += 1
    return spark.createDataFrame(
        rows, "row_no long, station string, event_time timestamp, co double, "
              "temperature double, humidity double, pm25 double")


def test_least_squares_is_minimum_norm(spark, monkeypatch):
    monkeypatch.setattr(linear, "COMBINE_FANIN", 2)
    rng = np.random.default_rng(0)
    n, steps = 400, 3
    x = rng.uniform(0, 1, (n, steps, 4))
    x[:, :, 0] = 0.0          # a feature that never varies: the fit is not unique
    x[:, :, 1] = x[:, :, 2]   # two features that always agree
    y = x[:, :, 3].sum(axis=1) + 0.1 * rng.standard_normal(n)
    df = spark.createDataFrame([(x[i].tolist(), float(y[i])) for i in range(n)],
                               "x array<array<double>>, y double").repartition(9)
    coef = linear.fit_least_squares(df)
    design = np.column_stack([np.ones(n), x.reshape(n, -1)])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(coef, expected, atol=1e-8)
    pred = df.select(linear.linear_prediction("x", coef).alias("p"), "x").collect()
    for r in pred[:10]:
        assert math.isclose(r["p"], float(np.dot(coef, [1.0, *np.ravel(r["x"])])), abs_tol=1e-9)
