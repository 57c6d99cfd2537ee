"""Language identification for texts that may mix languages.

Words are scored by the byte trigrams they are made of, counted in texts of
known language. The script of a word rules out languages that do not use it.
The Viterbi algorithm then finds the most likely language of every word, where
each switch of language costs a penalty, so that stray words do not break a
passage. Runs of one language are the spans; the language with most letters is
the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.llm.pretokens import LETTER, split
from haze.llm.quality import held_out
from haze.llm.tables import documents, slices, utf8_parts
from haze.llm.word_bpe import library_classes
from haze.session import ship_package

SAMPLE_PARTS, DOCS_PER_PART = 64, 10  # so many documents of each language are learnt from
SAMPLE_CHARS = 4000  # of each
GRAMS = 1 << 16
SWITCH_PENALTY = 8.0  # in natural logarithms, as the word scores
OTHER_SCRIPT = -30.0
MIN_SCRIPT_SHARE = 0.02  # of a language's words, for it to count as using a script
SLICE_BYTES = 12 << 20
UNKNOWN = "und"
# First characters of scripts in order; each reaches to the next one's start.
SCRIPTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"),
           (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
           (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"))
_SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
_SCRIPT_NAMES = sorted({n for _, n in SCRIPTS})
_SCRIPT_IDS = np.array([_SCRIPT_NAMES.index(n) for _, n in SCRIPTS])


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    grams: np.ndarray  # GRAMS x languages, log probabilities
    scripts: np.ndarray  # scripts x languages, 0 or OTHER_SCRIPT


def _letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of letters with a blank on both sides; all words as numbers; words per text."""
    words, per_text = split(pc.utf8_lower(texts), library_classes())
    coded = words.dictionary_encode()
    distinct = [w.decode().strip() for w in coded.dictionary.to_pylist()]
    kinds = library_classes()
    good = np.fromiter((bool(w) and kinds[ord(w[-1])] == LETTER for w in distinct), bool, len(distinct))
    number = np.cumsum(good) - 1
    picks = coded.indices.to_numpy()
    keep = good[picks]
    ends = np.concatenate(([0], np.cumsum(keep)))[np.cumsum(per_text)]
    kept = pa.array([f" {w} " for w, g in zip(distinct, good, strict=True) if g], pa.string())
    return kept, number[picks[keep]], np.diff(ends, prepend=0)


def _grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all words, joined, and where each word's begin. No word is empty."""
    data, offsets = utf8_parts(words)
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    mixed = (raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA77 + raw[2:] * 0xC2B2AE3D) >> np.uint32(16)
    starts = offsets[:-1]
    inside = np.ones(len(mixed), bool)
    edges = offsets[1:-1]
    inside[edges - 2] = inside[edges - 1] = False  # trigrams across two words
    return mixed[inside], starts - 2 * np.arange(len(starts))


def _script(words: pa.Array) -> np.ndarray:
    first = np.fromiter((ord(w[1]) for w in words.to_pylist()), np.int64, len(words))
    return _SCRIPT_IDS[np.searchsorted(_SCRIPT_STARTS, first, "right") - 1]


def fit(docs: DataFrame, usable: Column | None = None) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded number of documents of every language.

    ``usable``, a condition on doc_id, sets documents aside.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.filter("lang is not null").filter(F.lit(True) if usable is None else usable)
    draw = F.xxhash64(F.lit("language"), "doc_id")
    place = Window.partitionBy("lang", "part").orderBy("draw")
    drawn = (known.select("doc_id", "lang", draw.alias("draw"), F.pmod(draw, F.lit(SAMPLE_PARTS)).alias("part"))
             .withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= DOCS_PER_PART).select("doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                words, picks, _ = _letter_words(texts)
                if not len(words):
                    continue
                grams, starts = _grams(words)
                times = np.bincount(picks, minlength=len(words))
                sizes = np.diff(np.append(starts, len(grams)))
                counts = np.bincount(grams, np.repeat(times, sizes), GRAMS + len(_SCRIPT_NAMES))
                counts[GRAMS:] += np.bincount(_script(words), times, len(_SCRIPT_NAMES))
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(at)), pa.array(at), pa.array(counts[at])],
                                                 ["lang", "gram", "n"])

    # One row per language and trigram hash reaches the driver, however large the corpus.
    counts = (docs.join(drawn, "doc_id", "left_semi").select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
              .mapInArrow(count, "lang string, gram long, n double")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(set(counts["lang"])))
    table = np.zeros((GRAMS + len(_SCRIPT_NAMES), len(languages)))
    table[counts["gram"], counts["lang"].map(languages.index)] = counts["n"]
    grams, scripts = table[:GRAMS] + 0.1, table[GRAMS:]
    used = scripts >= MIN_SCRIPT_SHARE * scripts.sum(axis=0, keepdims=True)
    used |= ~used.any(axis=1, keepdims=True)  # a script that no language uses tells nothing
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.where(used, 0, OTHER_SCRIPT).astype(np.float32))


def _viterbi(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The best state of every word. All texts advance together, a word at a time; the longest come first."""
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for t in range(steps):
        rows = starts[:active[t]] + t
        now = best[:active[t]]
        top = now.argmax(axis=1)
        other = now[np.arange(len(now)), top][:, None] - SWITCH_PENALTY
        source[rows] = top
        switched[rows] = other > now
        np.maximum(now, other, out=now)
        now += scores[rows]
    state = best.argmax(axis=1)
    states = np.zeros(len(scores), np.int16)
    for t in range(steps - 1, -1, -1):
        rows, now = starts[:active[t]] + t, state[:active[t]]
        states[rows] = now
        state[:active[t]] = np.where(switched[rows, now], source[rows], now)
    return states


def label_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and spans of every whole text.

    ``spans`` lists runs of words of one language: first word, number of words,
    language. ``score`` is the share of letters in ``lang_pred``. A text without
    letters, or null, is ``und`` with score 0 and no spans.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names, n = model.languages, len(model.languages)
        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                words, picks, counts = _letter_words(piece.column("text"))
                pred, score, spans = [UNKNOWN] * len(counts), np.zeros(len(counts)), [[]] * len(counts)
                if len(picks) and n:
                    grams, starts = _grams(words)
                    scores = np.add.reduceat(model.grams[grams], starts) + model.scripts[_script(words)]
                    states = _viterbi(scores[picks], counts)
                    letters = (pc.utf8_length(words).to_numpy() - 2)[picks]
                    owner = np.repeat(np.arange(len(counts)), counts)
                    share = np.bincount(owner * n + states, letters, len(counts) * n).reshape(-1, n)
                    total = share.sum(axis=1)
                    top = share.argmax(axis=1)
                    score = share.max(axis=1) / np.maximum(total, 1)
                    turn = np.flatnonzero(np.diff(owner * n + states, prepend=-1))
                    spans = [[] for _ in counts]
                    begin = np.cumsum(counts) - counts
                    for at, size in zip(turn.tolist(), np.diff(np.append(turn, len(states))).tolist(), strict=True):
                        spans[owner[at]].append({"first": at - int(begin[owner[at]]), "words": size, "lang": names[states[at]]})
                    pred = [names[k] if t else UNKNOWN for k, t in zip(top, total, strict=True)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(pred, pa.string()), pa.array(score),
                                                  pa.array(spans, span)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<first: int, words: int, lang: string>>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and spans of every document, learnt without a fifth of the documents."""
    docs = documents(spark, data_dir)
    found = label_spans(docs, fit(docs, ~held_out(5, 0)))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "spans")
