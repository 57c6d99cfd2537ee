"""The hourly archive, unhealthy spells, next-day forecasts and topic health."""

import datetime as dt

import pytest

from haze.operators import next_day
from haze.operators.archive import hourly_archive, unhealthy_spells
from haze.plans import archive, archive_sql
from tests.reference import mismatches

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
MEASURES = ("pm25", "pm10", "co", "temperature", "humidity", "aqi")


def hour(n):
    return T0 + dt.timedelta(hours=n)


@pytest.mark.parametrize("name", ["build_hourly_archive", "unhealthy_spells", "topic_health"])
def test_job_equals_reference_sql(spark, any_dir, name):
    job = getattr(archive, name)
    assert mismatches(job(spark, any_dir), getattr(archive_sql, name.upper()), any_dir) == []


def test_history_fills_what_the_topic_lacks(spark):
    means = ", ".join(f"{m}_mean double" for m in MEASURES)
    rollup = spark.createDataFrame(
        [("in", "delhi", hour(0), 3, 10.0, None, None, 20.0, 30.0, 90.0)],
        f"country string, city string, window_start timestamp, readings long, {means}")
    series = spark.createDataFrame(
        [("in", "delhi", hour(0), 1.0, 2.0, float("nan"), 4.0, 5.0, 6),
         ("in", "delhi", hour(0) + dt.timedelta(minutes=30), 1.0, 3.0, float("nan"), 4.0, 5.0, 6),
         ("in", "delhi", hour(5), 7.0, None, None, None, None, 8)],
        "country string, city string, record_time timestamp, pm25 double, pm10 double, co double, "
        "temperature double, humidity double, aqi int")
    both, late = hourly_archive(rollup, series).orderBy("hour").collect()
    assert both[3:] == (3, 10.0, 3.0, None, 20.0, 30.0, 90.0, ["pm10"])
    assert late[3:] == (0, 7.0, None, None, None, None, 8.0, ["pm25", "aqi"])


def test_spells_end_at_gaps_and_unknown_hours(spark):
    aqi = {0: 101.0, 1: 150.0, 2: 150.0, 3: 100.0, 4: 120.0, 5: None, 6: 130.0, 8: 140.0}
    rows = [("in", "delhi", hour(h), a, None if h == 1 else 10.0 * h) for h, a in aqi.items()]
    df = spark.createDataFrame(rows, "country string, city string, hour timestamp, aqi double, pm25 double")
    got = unhealthy_spells(df).orderBy("start_time").select("hours", "peak_aqi", "pm25_mean", (
        "peak_time")).collect()
    assert [(r.hours, r.peak_aqi, r.pm25_mean) for r in got] == [
        (3, 150.0, 10.0), (1, 120.0, 40.0), (1, 130.0, 60.0), (1, 140.0, 80.0)]
    assert got[0].peak_time.replace(tzinfo=dt.timezone.utc) == hour(1)


def days_table(spark, days):
    rows = [("in", "delhi", T0 + dt.timedelta(days=d), *values) for d, values in days]
    return spark.createDataFrame(rows, "country string, city string, window_start timestamp, pm25_mean double, "
                                       "co_mean double, temperature_mean double, humidity_mean double")


def test_daily_windows_span_gaps_and_split_by_date(spark):
    days = [(d, (float(d), 1.0, 2.0, None if d == 3 else 3.0)) for d in range(20) if d != 12]
    got = next_day.daily_windows(days_table(spark, days)).orderBy("last_date").collect()
    last = [(r.last_date - T0.date()).days for r in got]
    # Day 3 misses an input and day 12 has no row, so day 11 has no known next day.
    assert last == [7, 8, 9, 10, 13, 14, 15, 16, 17, 18, 19]
    assert [r.split for r in got] == ["train"] * 8 + ["test"] * 2 + [None]
    assert [v[0] for v in got[0].x] == [0, 1, 2, 4, 5, 6, 7]
    assert [r.y for r in got] == [d + 1.0 for d in last[:-1]] + [None]


def test_next_day_forecast_is_finite_with_extreme_days(spark):
    days = [(d, (float(d % 5), float("inf") if d == 30 else 1.0, 1e300 if d == 39 else 2.0, 3.0)) for d in range(40)]
    windows = next_day.daily_windows(days_table(spark, days))
    rows = next_day.forecast(windows, next_day.fit(windows)).collect()
    assert rows and all(abs(r.pm25_forecast) < 1e6 for r in rows)
    few = next_day.daily_windows(days_table(spark, days[:7]))
    assert few.count() == 1 and next_day.fit(few) is None


def test_next_day_forecast_beats_the_mean(spark, data_root):
    rows = archive.forecast_next_day_pm25(spark, f"{data_root}/sf0.01").collect()
    assert len({(r.country, r.city, r.forecast_date) for r in rows}) == len(rows)
    known = [r for r in rows if r.pm25_actual is not None]
    assert len(known) >= 100
    mean = sum(r.pm25_actual for r in known) / len(known)
    assert sum((r.pm25_forecast - r.pm25_actual) ** 2 for r in known) < sum((mean - r.pm25_actual) ** 2 for r in known)
