"""Toxicity scores from boosted trees over a few dense features.

A lexicon is learnt first: word beginnings that stand in toxic documents far
more often than in others. Each text is then described by how dense lexicon
words are, how many stand near a second-person word, how many are disguised
with digits or signs, and its rates of capitals and punctuation. Boosted trees
turn these features into a probability, which an isotonic curve calibrates.
Every labelled document serves all three steps: what a later step learns from
it comes from a lexicon and trees that have not seen it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm.quality import held_out
from haze.llm.tables import documents, staged
from haze.session import ship_package
from haze.sources.tables import read_table

TRAINING_DOCS = 12_000  # of each label, drawn by a hash of their id
STEM_CHARS = (4, 5, 6, 7, 8)
LEXICON_SIZE = 400
MIN_RATIO, SURE = 5.0, 1.645  # so many times likelier in toxic documents, at least, with a certainty of 95 %
FOLDS = 3
NEAR_CHARS = 40
SECOND_PERSON = ("you", "your", "yours", "du", "dich", "dir", "dein", "deine", "tu", "te", "toi", "ton", "vous",
                 "votre", "tú", "ti", "usted", "ustedes", "vosotros")
FEATURES = ("hits", "density", "near", "disguised", "capitals", "punctuation", "size")
FLAGGED = 0.7

_PLAIN = bytes.maketrans(b"013457@$!", b"oleastasi")
_UPPER, _LETTER = slice(65, 91), np.array([chr(i).isascii() and chr(i).isalpha() or i > 127 for i in range(256)])
_MARKS = np.array([33 <= i < 127 and not chr(i).isalnum() for i in range(256)])


def _raw(text: str) -> bytes:
    return text.lower().encode()


def _automaton(stems: list[str]) -> ahocorasick.Automaton:
    """Finds stems and second-person words; bytes are passed as characters of the same number."""
    found = ahocorasick.Automaton()
    for word in SECOND_PERSON:
        found.add_word(_raw(word).decode("latin-1"), (len(_raw(word)), False))
    for stem in stems:
        found.add_word(_raw(stem).decode("latin-1"), (len(_raw(stem)), True))
    found.make_automaton()
    return found


def _places(automaton: ahocorasick.Automaton, raw: bytes) -> tuple[list[int], list[int]]:
    """Where lexicon words and second-person words begin."""
    hits, persons = [], []
    for last, (size, toxic) in automaton.iter(raw.decode("latin-1")):
        begin = last - size + 1
        if begin and _LETTER[raw[begin - 1]]:
            continue
        if toxic:
            if not hits or hits[-1] != begin:
                hits.append(begin)
        elif last + 1 == len(raw) or not _LETTER[raw[last + 1]]:
            persons.append(begin)
    return hits, persons


def describe(text: str | None, automaton: ahocorasick.Automaton) -> list[float]:
    """The FEATURES of one whole text; all 0 if it is null or empty."""
    if not text:
        return [0.0] * len(FEATURES)
    raw = _raw(text)
    hits, persons = _places(automaton, raw)
    undisguised = raw.translate(_PLAIN)
    disguised = len(set(_places(automaton, undisguised)[0]) - set(hits)) if undisguised != raw else 0
    near = 0
    if hits and persons:
        at = np.searchsorted(persons, hits)
        around = np.array([-NEAR_CHARS * 2, *persons, len(raw) + NEAR_CHARS * 2])
        near = int((np.minimum(hits - around[at], around[at + 1] - hits) <= NEAR_CHARS).sum())
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    letters, words = max(1, int(counts[_LETTER].sum())), counts[32] + 1
    return [float(len(hits)), 1000 * (len(hits) + disguised) / words, float(near), float(disguised),
            counts[_UPPER].sum() / letters, counts[_MARKS].sum() / len(raw), math.log1p(len(raw))]


def learn_lexicons(texts: DataFrame) -> list[list[str]]:
    """Word beginnings typical of rows (text, toxic, fold) whose ``toxic`` is 1.

    The first lexicon is learnt from all rows, and one more without each fold.
    The lower limit of a stem's likelihood ratio decides: few documents are
    enough if hardly any other has the stem, and chance finds stay out.
    """
    words = texts.select("toxic", "fold", F.explode(F.array_distinct(
        F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).filter(F.length("word") >= STEM_CHARS[0])
    cuts = F.array_distinct(F.array(*[F.substring("word", 1, n) for n in STEM_CHARS]))
    used = [F.lit(True), *(F.col("fold") != k for k in range(FOLDS))]
    counts = [F.count_if(rows & (F.col("toxic") == label)).alias(f"n{label}_{i}")
              for i, rows in enumerate(used) for label in (0, 1)]
    n = texts.agg(*counts).first()

    def least_ratio(i: int) -> Column:
        toxic, clean = F.col(f"n1_{i}") + 0.5, F.col(f"n0_{i}") + 0.5
        ratio = toxic / (n[f"n1_{i}"] + 1) / (clean / (n[f"n0_{i}"] + 1))
        return F.when(F.col(f"n1_{i}") > 0, F.log(ratio) - SURE * F.sqrt(1 / toxic + 1 / clean)).alias(f"least_{i}")

    least = [f"least_{i}" for i in range(len(used))]
    stems = words.select("toxic", "fold", F.explode(cuts).alias("stem")).groupBy("stem").agg(*counts)
    stems = staged(stems.select("stem", *map(least_ratio, range(len(used))))
                   .filter(F.greatest(*least) >= math.log(MIN_RATIO)), "toxicity-stems")
    lexicons = []
    for name in least:
        best = stems.filter(F.col(name) >= math.log(MIN_RATIO)).orderBy(F.desc(name), "stem").limit(LEXICON_SIZE)
        kept: set[str] = set()
        for stem in sorted((r["stem"] for r in best.collect()), key=len):
            if not any(stem[:n] in kept for n in STEM_CHARS):  # a longer stem says nothing beyond a shorter one it begins with
                kept.add(stem)
        lexicons.append(sorted(kept))
    return lexicons


def with_features(docs: DataFrame, stems: list[str], keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and the FEATURES of each row's ``text``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(stems)
        for batch in batches:
            rows = np.array([describe(t.as_py(), automaton) for t in batch.column("text")], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *map(pa.array, rows.T.copy())], [*keep, *FEATURES])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keep), *(f"{f} double" for f in FEATURES)])
    return docs.select("text", *keep).mapInArrow(run, schema)


def toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """doc_id and score (0 to 1) of every document, learnt from labels ``toxic`` 0 or 1.

    ``usable``, a condition on doc_id, sets labels aside. A null text counts as
    empty. If no document has one of the labels, every score is 0.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).filter(F.lit(True) if usable is None else usable).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64(F.lit("toxic"), "doc_id").alias("draw"))
    # Each label is dealt out in turn, so that even a few documents are spread over the folds.
    dealt = [known.filter(F.col("toxic") == label).orderBy("draw").limit(TRAINING_DOCS).select(
        "doc_id", "toxic", ((F.monotonically_increasing_id() + label) % FOLDS).cast("int").alias("fold")) for label in (0, 1)]
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(dealt[0].union(dealt[1])), "doc_id")  # at most 2 * TRAINING_DOCS rows
                   .select("text", "toxic", "fold"), "toxicity-sample")
    found = texts.select("toxic", "fold").distinct().collect()
    if len({r["toxic"] for r in found}) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    folds = sorted({r["fold"] for r in found})
    stems, *others = learn_lexicons(texts)
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    parts = [with_features(texts.filter(F.col("fold") == k), others[k], ["toxic", "fold"]) for k in folds]
    rows = vector.transform(staged(reduce(DataFrame.union, parts), "toxicity-features")).coalesce(4).cache()

    def grow(frame: DataFrame) -> GBTClassificationModel:
        return GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, seed=7).fit(frame)

    def probability(trees: GBTClassificationModel, frame: DataFrame) -> DataFrame:
        return trees.transform(frame).withColumn("p", vector_to_array("probability")[1])

    unseen = [probability(grow(rows.filter(F.col("fold") != k) if len(folds) > 1 else rows), rows.filter(F.col("fold") == k))
              .select("p", F.col("toxic").cast("double").alias("toxic")) for k in folds]
    curve = IsotonicRegression(featuresCol="p", labelCol="toxic", predictionCol="level").fit(reduce(DataFrame.union, unseen))
    scored = probability(grow(rows), vector.transform(with_features(docs, stems, ["doc_id"]))).select("doc_id", "p")
    # A hundredth of the trees' own probability keeps order within a level of the curve.
    return curve.transform(scored).select("doc_id", (0.99 * F.col("level") + 0.01 * F.col("p")).alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt without a third of the labels."""
    docs = documents(spark, data_dir)
    return toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out(3, 1)).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= FLAGGED).cast("int").alias("predicted"))
