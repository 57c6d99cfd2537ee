import zlib
from collections import Counter, defaultdict

from haze.llm.sharding import assign_shards


def placed(rows, spark, shards):
    df = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, size int")
    return assign_shards(df, shards).collect()


def test_shards_are_even_whole_and_gapless_with_one_text_in_a_third_of_rows(spark):
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (i % 29 + 1)) for i in range(6000)]
    got = placed(rows, spark, 6)
    texts = dict(rows)
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    load, slots = Counter(), defaultdict(list)
    for r in got:
        raw = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(load) == list(range(6))
    assert max(load.values()) < 1.06 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, "é")]
    got = sorted(placed(rows, spark, 24), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], r["size"], r["text_crc32"]) for r in got] == [
        (1, 8, 0), (2, 8, 0), (2, 8, 0), (3, 10, zlib.crc32("é".encode()))]
    assert placed([], spark, 24) == []
