import datetime as dt
from haze.sources.tables import read_table
from haze.streaming.silence import SPANS, join_spans, silences


def test_a_day_is_no_silence_and_late_records_end_one(spark):
    hour = lambda h: dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)
    spans = [("x", "a", 0, 5), ("x", "a", 29, 30), ("x", "b", 0, 1), ("x", "b", 60, 61), ("x", "c", 70, 76), (None, None, 0, 100)]
    found = lambda rows: sorted((r["city"], r["last_heard"], r["heard_again"]) for r in silences(join_spans(
        spark.createDataFrame([(a, b, hour(c), hour(d)) for a, b, c, d in rows], SPANS))).collect())
    assert found(spans) == [("a", hour(30), None), ("b", hour(1), hour(60)), ("b", hour(61), None)]
    assert found([*spans, ("x", "b", 25, 37), ("x", "b", 80, 80)]) == [("a", hour(30), None)]
    assert found([]) == []
