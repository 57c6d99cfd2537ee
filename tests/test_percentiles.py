import datetime as dt
import random
from collections import defaultdict

from haze.operators.percentiles import hourly_summaries, percentiles_between, percentiles_by_period


def right(values, found, q):
    return (found in values and sum(v < found for v in values) <= (q + 0.01) * len(values)
            and sum(v <= found for v in values) >= (q - 0.01) * len(values))


def test_periods_and_ranges_from_summaries(spark):
    draw = random.Random(6)
    start = dt.datetime(2026, 1, 30, 22)
    rows = [("X", draw.choice(["Big", "big ", "BIG", "big", "small"][: 4 if i % 40 else 5]), start + dt.timedelta(minutes=draw.randrange(12_000)),
             round(draw.lognormvariate(3, 1), 2)) for i in range(40_000)]
    odd = [("x", "big", None, 1.0), ("x", "big", start, None), ("x", "big", start, float("nan")), ("x", " ", start, 1.0), (None, "big", start, 1.0)]
    df = spark.createDataFrame(rows + odd, "country string, city string, event_time timestamp, pm25 double")
    summaries = hourly_summaries(df).cache()

    want = defaultdict(list)
    for _, city, at, value in rows:
        day = at.date()
        for period, first in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1))):
            want[city.strip().lower(), period, first].append(value)
    got = {(r["city"], r["period"], r["start_date"]): r for r in percentiles_by_period(summaries).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key]["readings"] == len(values)
        assert all(right(values, got[key][f"p{round(100 * q)}"], q) for q in (0.5, 0.9, 0.99)), key

    low, high = dt.datetime(2026, 1, 31, 5), dt.datetime(2026, 2, 2, 17)
    values = [v for _, city, at, v in rows if low <= at < high and city != "small"]
    big = percentiles_between(summaries, low, high).filter("city = 'big'").first()
    assert big["readings"] == len(values) and right(values, big["p90"], 0.9)
    assert hourly_summaries(df.limit(0)).collect() == []
