"""Held-out accuracy of the quality and toxicity scores, and their odd rows."""

import random

import pytest

from haze.llm import quality, toxicity

GOOD = "the museum opened a careful exhibition about river trade and its long history with maps letters and tools".split()
BAD = "click buy now cheap deal win free bonus offer subscribe limited best price casino pills www".split()
# Invented insults, so that no real ones are needed.
INSULTS = ["grumbold", "snivelwort", "blatherskane"]


def auc(scored):
    ones, zeros = ([s for s, y in scored if y == v] for v in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        good, toxic = int(draw.random() < 0.6), int(draw.random() < 0.4)
        words = draw.choices(GOOD if good else BAD, k=draw.randrange(30, 120))
        if toxic:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), f"you {draw.choice(INSULTS)}")
        rows.append((i, " ".join(words)))
        labels.append((i, good, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: (q, t) for i, q, t in labels}


def test_quality_of_held_out_documents(spark, corpus):
    docs, labels, truth = corpus
    model = quality.fit(docs, labels, ~quality.held_out(5, 0))
    got = quality.with_score(docs.filter(quality.held_out(5, 0)), model).collect()
    assert len(got) > 100 and auc([(r["score"], truth[r["doc_id"]][0]) for r in got]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, " ".join(GOOD) * 20_000), (4, None)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in quality.with_score(odd, model).collect())
    assert quality.with_score(odd.limit(0), model).collect() == []


def test_quality_without_labels_is_a_half(corpus):
    docs, labels, _ = corpus
    rows = quality.with_score(docs.limit(5), quality.fit(docs, labels.limit(0))).collect()
    assert [r["score"] for r in rows] == [0.5] * 5


def test_toxicity_of_held_out_documents(spark, corpus):
    docs, labels, truth = corpus
    odd = [(2000, None), (2001, ""), (2002, " ".join(GOOD) * 20_000), (2002, None), (2003, " ".join(GOOD) + " you gRumb0ld! " * 3)]
    everything = docs.union(spark.createDataFrame(odd, "doc_id long, text string"))
    got = toxicity.toxicity(everything, labels, ~quality.held_out(3, 1)).collect()
    assert len(got) == 905 and all(0 <= r["score"] <= 1 for r in got)
    unseen = {r["doc_id"] for r in docs.filter(quality.held_out(3, 1)).collect()}
    assert auc([(r["score"], truth[r["doc_id"]][1]) for r in got if r["doc_id"] in unseen]) > 0.95
    scores = {r["doc_id"]: r["score"] for r in got}
    assert scores[2001] < toxicity.FLAGGED <= scores[2003]
    assert toxicity.toxicity(docs.limit(0), labels).collect() == []


def test_toxicity_learnt_from_few_labels(spark, corpus):
    docs, labels, truth = corpus
    # Seven toxic documents among the labelled ones: an insult stands in fewer than that.
    toxic = sorted(i for i, (_, t) in truth.items() if t)[:7]
    few = labels.filter((labels.toxic == 0) & (labels.doc_id < 300) | labels.doc_id.isin(toxic))
    got = toxicity.toxicity(docs.filter("doc_id >= 300"), few).collect()
    assert len({r["score"] for r in got}) == 1  # no labelled document is among these
    got = toxicity.toxicity(docs, few).collect()
    assert auc([(r["score"], truth[r["doc_id"]][1]) for r in got if r["doc_id"] >= 300]) > 0.95
