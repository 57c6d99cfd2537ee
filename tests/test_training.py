"""Preparing station records: windows, splits, scaling and simulated CO."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from haze.operators import training
from haze.plans import training as jobs

T0 = dt.datetime(2025, 1, 1)


def _scaled(spark, lengths):
    """Made-up scaled rows: station s{i} has lengths[i] hourly rows with pm25 = row index."""
    rows, row_no = [], 0
    for i, n in enumerate(lengths):
        for t in range(n):
            rows.append((row_no, f"s{i}", T0 + dt.timedelta(hours=t), 0.1, 0.2, 0.3, float(t)))
            row_no += 1
    return spark.createDataFrame(
        rows, "row_no long, station string, event_time timestamp, co double, "
              "temperature double, humidity double, pm25 double")


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == b or (math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("chunk_rows", [24, 30, 8192])
def test_window_counts_and_labels(spark, chunk_rows):
    windows = training.make_sequences(_scaled(spark, [24, 25, 30, 100]), chunk_rows=chunk_rows)
    got = {}
    for r in windows.collect():
        got.setdefault(r["station"], []).append(r)
    assert {s: len(v) for s, v in got.items()} == {"s1": 1, "s2": 6, "s3": 76}
    for rows in got.values():
        for r in rows:
            label = r["y"]
            assert [step[3] for step in r["x"]] == [label - 24 + k for k in range(24)]
    assert min(r["y"] for r in got["s1"]) == 24.0


def test_chronological_split_sizes(spark):
    windows = training.make_sequences(_scaled(spark, [30, 124]), keep_positions=True)
    split = training.chronological_split(windows)
    counts = {(r["station"], r["split"]): r["count"]
              for r in split.groupBy("station", "split").count().collect()}
    assert counts == {("s0", "train"): 3, ("s0", "validation"): 1, ("s0", "test"): 2,
                      ("s1", "train"): 72, ("s1", "validation"): 8, ("s1", "test"): 20}
    order = split.filter(F.col("station") == "s1").orderBy("window_index").collect()
    assert [r["split"] for r in order] == ["train"] * 72 + ["validation"] * 8 + ["test"] * 20


def test_minmax_constant_column_is_zero_and_inverts(spark):
    rows = spark.createDataFrame(
        [(1, "a", T0, 5.0, 10.0, 1.0, 10.0), (2, "a", T0, 5.0, 20.0, 2.0, 20.0),
         (3, "a", T0, 5.0, 30.0, 3.0, 30.0)],
        "row_no long, station string, event_time timestamp, co double, temperature double, "
        "humidity double, pm25 double")
    bounds = training.scaler_bounds(training.fit_minmax(rows))
    scaled = training.apply_minmax(rows, bounds).orderBy("row_no").collect()
    assert [r["temperature"] for r in scaled] == [0.0, 0.5, 1.0]
    assert [r["co"] for r in scaled] == [0.0, 0.0, 0.0]
    back = training.inverse_minmax(training.apply_minmax(rows, bounds), bounds)
    assert sorted(r["co"] for r in back.collect()) == [5.0, 5.0, 5.0]


def test_simulated_co_statistics_and_repeatability(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    filled = jobs.fill_missing_co(spark, data_dir)
    values = [r["co"] for r in filled.filter("co_filled").collect()]
    n = len(values)
    assert n > 0
    mean = sum(values) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    assert abs(mean - 0.8) < 1.2 / math.sqrt(n)
    assert abs(sd - 0.3) < 0.9 / math.sqrt(n)
    again = jobs.fill_missing_co(spark, data_dir).repartition(7)
    first = {r["row_no"]: r["co"] for r in filled.collect()}
    assert all(_same(first[r["row_no"]], r["co"]) for r in again.collect())
    kept = filled.filter(~F.col("co_filled")).join(
        jobs.read_training_table(spark, data_dir).select("row_no", F.col("co").alias("raw")), "row_no")
    assert kept.filter(~F.col("co").eqNullSafe(F.col("raw")) & ~F.isnan("co")).count() == 0


def test_csv_with_reference_headers_reads_back(spark, small_dir):
    import os

    from haze.session import scratch_path
    from haze.sources.csv import read_history_csv

    rows = jobs.read_training_table(spark, small_dir)
    folder = os.path.join(scratch_path(spark, "test-csv"), "hours")
    rows.select("row_no", "station", "event_time", "co", F.col("temperature").alias("TEMP"),
                "humidity", F.col("pm25").alias("pm2.5")) \
        .write.option("header", True).option("nullValue", "NA").csv(folder)
    back = read_history_csv(spark, folder)
    assert set(back.columns) == {"row_no", "station", "event_time", "co", "temperature",
                                 "humidity", "pm25"}
    assert back.count() == rows.count()
    assert back.filter(F.col("pm25").isNull()).count() == rows.filter(F.col("pm25").isNull()).count()
    picked = training.select_features(back)
    assert picked.columns[-4:] == ["co", "temperature", "humidity", "pm25"]
    with pytest.raises(ValueError, match="humidity"):
        training.select_features(back.drop("humidity"))

