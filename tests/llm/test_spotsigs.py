import hashlib

from pyspark.sql import functions as F

from haze.llm.spotsigs import edit_resistance, signatures, similar_documents

TEXT = " ".join(f"the word{i} stands here of line{i}" for i in range(60))


def test_edited_texts_and_wrap_around(spark):
    rows = [(5, TEXT), (900, None), (7, "é" * 10), (8, TEXT), (1000, "short one"), (6, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string")
    got = {r["doc_id"]: r for r in edit_resistance(docs).collect()}
    order = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        k = len(text) // 3
        edited = text[:len(text) - k] + after[:k]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest(), i
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
    assert got[5]["fingerprint"] == got[8]["fingerprint"] != got[7]["fingerprint"]
    assert got[8]["near_edited"] > 0.4 and got[8]["near_next"] == 0
    assert edit_resistance(docs.limit(0)).collect() == []


def test_similar_sets_equal_comparison_of_all_pairs(spark):
    words = TEXT.split()
    texts = {i: " ".join(words[:len(words) - 6 * k] + [f"the own{i}"] * (i % 3)) for i, k in enumerate([0, 0, 2, 5, 9, 30, 31, 45])}
    texts |= {20: None, 21: "", 22: "nothing alike"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    classes, pairs = similar_documents(docs)
    members = {r["doc_id"]: r["class_id"] for r in classes.collect()}
    assert members[21] == 20 and members.keys() == texts.keys()
    sets = {r[0]: set(r[1]) for r in docs.select("doc_id", signatures(F.col("text"))).collect()}
    firsts = sorted(set(members.values()))
    jaccard = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    want = {(a, b): jaccard(a, b) for a in firsts for b in firsts if a < b and jaccard(a, b) >= 0.8}
    assert want and {(r["a"], r["b"]): r["similarity"] for r in pairs.collect()} == want


def test_every_part_of_a_text_without_anchors_counts(spark):
    # Made-up words of no language.
    lines = [" ".join(f"zq{i}x{k}" for k in range(8)) for i in range(40)]
    texts = {"whole": lines, "other end": [*lines[:-1], "zq39x0 zq39x1 vv vv vv vv vv vv"], "one more word": ["vv " + lines[0], *lines[1:]],
             "same start": [lines[0], *(line.replace("z", "w") for line in lines[1:])]}
    rows = [(name, mark.join(t)) for name, t in texts.items() for mark in ("\n", ". ")]
    got = {}
    for name, chains in spark.createDataFrame(rows, "name string, text string").select("name", signatures(F.col("text"))).collect():
        got.setdefault(name, []).append(set(chains))
    for i in range(2):
        whole = got["whole"][i]
        alike = {name: len(whole & sets[i]) / len(whole | sets[i]) for name, sets in got.items()}
        assert 0.9 < alike["other end"] < 1 and 0.9 < alike["one more word"] < 1 and alike["same start"] < 0.1
