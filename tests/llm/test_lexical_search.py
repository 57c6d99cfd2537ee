import math
import random
import re
from collections import Counter

import numpy as np

from haze.llm.lexical_search import IMPACT_BOUND, multiply_exactly, search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]


def brute(docs, items, top):
    counts = {doc: Counter(terms(text)) for doc, text in docs if terms(text)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    out = set()
    for name, text in items:
        scores = []
        for doc, have in counts.items():
            norm, score = 75 + 25 * have.total() * n_docs // n_terms, 0
            for term in terms(text):
                df = sum(term in c for c in counts.values())
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1000000000 * have[term] // (1000 * have[term] + 12 * norm))
            if score > 0:
                scores.append((-score, doc))
        out |= {(name, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


def test_ranks_equal_scores_of_every_document(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choices(["a", "B", "É", "dé", "x1", "rare", "İ_z", "q\x00q"], [9, 5, 3, 1, 1, 1, 1, 1], k=n))
    docs = [(i, text(draw.randrange(40))) for i in range(120)]
    docs += [(200 + i, "rare words, twice: rare") for i in range(9)] + [(300, None), (301, "?!"), (302, "a " * 5000)]
    items = [(i, text(draw.choice([1, 3, 12]))) for i in range(8)] + [(20, "RARE"), (21, None), (22, "unseen"), (20, "RARE")]
    docs_df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, item int").repartition(5)
    items_df = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, doc_id string")
    got = [tuple(r) for r in search(docs_df, items_df, 6).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(docs, items, 6)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a a")], "item_id int, text string")
    assert [r["doc_id"] for r in search(docs, items).collect()] == [1]
    assert search(docs.limit(0), items).collect() == search(docs, items.limit(0)).collect() == []


def test_sums_beyond_the_precision_of_doubles_stay_exact():
    weights, impacts = np.array([[2**40 + 1, 3, 2**39 + 7]]), np.array([[IMPACT_BOUND - 1], [7], [IMPACT_BOUND - 3]])
    assert multiply_exactly(weights, impacts.astype(float)).tolist() == (weights @ impacts).tolist()
