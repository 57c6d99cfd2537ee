import hashlib
import random
import re

from haze.llm.contamination import contamination_report, find_near_passages, find_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size=10):
    out = {}
    for doc, text in docs:
        have, hit, found = words(text), set(), set()
        for name, passage in items:
            item = words(passage)
            n = min(size, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for j in range(len(have) - n + 1):
                    if have[j:j + n] == item[i:i + n]:
                        hit.update(range(j, j + n))
                        found.add(str(name))
        names = ",".join(sorted(found))
        out[doc] = (len(have), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    return out


def test_report_equals_search_of_every_window(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choices(["a", "b", "É", "dé", "x1"], [5, 3, 1, 1, 1], k=n))
    items = [(i, text(draw.choice([1, 4, 9, 10, 11, 25]))) for i in range(1, 12)]
    items += [(20, "a a a a a a a a a a a a"), (21, ""), (22, None), (23, "--!"), (23, "--!"), (None, "zz Yy zz")]
    docs = [(i, text(draw.randrange(60))) for i in range(40)]
    docs += [(100 + i, f"{text(5)}, {t}! {text(3)}") for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "a " * 300), (203, "ZZ yy; zz"), (204, "?! a")]
    assert len({t for _, t in items if t == "a a a a a a a a a a a a"}) == 1
    items_df = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, doc_id string")
    docs_df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, term int")
    got = {r["doc_id"]: tuple(r)[1:] for r in contamination_report(docs_df, items_df).collect()}
    want = brute(docs, [("" if i is None else i, t) for i, t in items])
    assert got == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r)[:4:3] for r in contamination_report(docs, none).collect()] == [(1, 0)]
    assert contamination_report(docs.limit(0), none).collect() == []


def test_changed_passages_are_near_matches(spark):
    item = [f"w{i}" for i in range(30)]
    every = lambda change: " ".join(w for i, word in enumerate(item) for w in (change(word) if i % 7 == 6 else [word]))
    docs = {1: "so " * 9 + " ".join(item), 2: every(lambda w: [w, "more"]), 3: "so " + every(lambda w: []), 4: "so so " + every(lambda w: ["other"]),
            5: " so so so ".join(item), 6: " ".join(reversed(item)), 7: " ".join(item[:7]), 8: "w3 " * 50, 9: None}
    docs_df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "x y z")], "item_id int, text string")
    assert {r["doc_id"] for r in find_passages(docs_df, items)[0].collect()} == {1}
    assert {tuple(r) for r in find_near_passages(docs_df, items).collect()} == {(i, "1") for i in (1, 2, 3, 4)}


def near(have, item, size=10, slack=2):
    """Whether a window of ``item`` has all but a fifth of its words in ``have``, shifted by ``slack`` at most."""
    need = min(size, len(item))
    for start in range(len(item) - need + 1 if need else 0):
        hits = [(i, j) for i in range(start, start + need) for j, word in enumerate(have) if word == item[i]]
        for least in {j - i for i, j in hits}:
            pairs = [(i, j) for i, j in hits if least <= j - i <= least + slack]
            if min(len({i for i, _ in pairs}), len({j for _, j in pairs})) >= need - need // 5:
                return True
    return False


def test_near_matches_equal_comparing_every_window(spark):
    draw = random.Random(5)
    text = lambda n: draw.choices("abcdefghijkl", [6, 5, 4, 3] + [1] * 8, k=n)
    items = {str(i): text(draw.choice([1, 2, 5, 9, 10, 14, 70, 90])) for i in range(25)}

    def changed(item):
        begin = draw.randrange(len(item))
        out = [w for word in item[begin:begin + 14] for w in draw.choices([[word], [], [word, "a"], ["b"]], [12, 1, 1, 1])[0]]
        return text(draw.randrange(6)) + out + text(draw.randrange(6))

    docs = {i: changed(draw.choice(list(items.values()))) for i in range(150)} | {150: [], 151: text(300)}
    want = {(d, i) for d, have in docs.items() for i, item in items.items() if near(have, item)}
    assert any(len(items[i]) > 64 for _, i in want) and len(want) < len(docs) * len(items) / 2
    docs_df = spark.createDataFrame([(d, " ".join(t)) for d, t in docs.items()] + [(None, " ".join(items["1"]))], "doc_id long, text string")
    items_df = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id string, text string")
    assert {tuple(r) for r in find_near_passages(docs_df, items_df).collect()} == want
    assert find_near_passages(docs_df, items_df.limit(0)).collect() == []
