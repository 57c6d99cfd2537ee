import random

import xxhash

from haze.llm import components, simhash
from haze.llm.components import connected_components
from haze.llm.simhash import fingerprint, link_fingerprints, near_duplicates
from haze.llm.tables import staged


def roots(nodes, links):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_paths_stars_and_loose_links(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(100, 180)] + [(5, i) for i in range(300, 400)] + [(7, 7), (9, 8), (8, 9)]
    links += [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(90)]
    want = roots({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want) and {r["node"]: r["component"] for r in got} == want


def test_fingerprint_bits():
    text = "The cat\tsat ON the\x0b mat x the cat sat on"
    words = ["the", "cat", "sat", "on", "the", "mat x", "the", "cat", "sat", "on"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(8)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 4)
    assert fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_links_equal_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    flips = lambda x, n: x ^ sum(1 << b for b in draw.sample(range(64), n))
    bits = {0, (1 << 64) - 1, 7, 15}
    for _ in range(60):
        x = draw.getrandbits(64)
        for _ in range(draw.randrange(6)):
            bits.add(x)
            x = flips(x, draw.choice([1, 2, 3, 3, 3, 4, 5]))
    center = draw.getrandbits(64)
    bits |= {flips(center, draw.randrange(6)) for _ in range(150)}  # a dense cluster
    want = roots(bits, [(a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 3])
    signed = {b - (1 << 64) if b >> 63 else b: r for b, r in want.items()}
    got = link_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long")).collect()
    assert len(got) == len(signed)
    groups = {}
    for r in got:
        groups.setdefault(r["component"], set()).add(signed[r["bits"]])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.values()))


def broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_the_search_for_links_broadcasts_nothing(spark, monkeypatch):
    found = []

    def recorded(links):
        found.append(broadcasts(links))
        return connected_components(links)

    monkeypatch.setattr(simhash, "connected_components", recorded)
    prints = spark.range(500).selectExpr("xxhash64(id) AS bits")
    assert link_fingerprints(prints).count() == 500
    assert found == [0, 0]


def test_grouping_broadcasts_nothing(spark, monkeypatch):
    found = []

    def recorded(df, name):
        found.append(broadcasts(df))
        return staged(df, name)

    monkeypatch.setattr(simhash, "staged", recorded)
    monkeypatch.setattr(components, "staged", recorded)
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(20)], "doc_id long, text string")
    groups = near_duplicates(docs)
    assert broadcasts(groups) == 0 and groups.count() == 20
    assert len(found) > 8 and not any(found)


def test_documents_of_one_group_share_their_smallest_id(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(9, base), (4, base), (12, base + " more"), (3, None), (8, " "), (1, "other text"), (1, "other text")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, bits int")
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect())
    assert got == [(1, 1), (1, 1), (3, 3), (4, 4), (8, 3), (9, 4), (12, 4)]
    assert near_duplicates(docs.limit(0)).collect() == []
