"""Text quality by compression.

Two zstandard dictionaries are made from text labelled good and bad. A new
text is cut into short pieces, so that the dictionary matters more than the
text's own repetitions, and each piece is compressed with both. By how much
the good dictionary saves more, relative to the text's length, becomes a
score between 0 and 1 through a logistic curve fitted on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm.tables import documents
from haze.session import ship_package
from haze.sources.tables import read_table

PIECE_BYTES = 1000
LEVEL = 3
DICTIONARY_DOCS = 800  # of each label; their first DICTIONARY_CHARS characters are used
DICTIONARY_CHARS = 1000
CURVE_DOCS = 4000  # further labelled documents, of both labels, that the curve is fitted on
DAMPING_BYTES = 200  # keeps very short texts near the middle
ACCEPTED = 0.3


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        packers = [zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if d else None)
            for d in (self.good, self.bad)]
        good, bad = (p.compress for p in packers)
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            raw = (text or "").encode()
            pieces = [raw[at:at + PIECE_BYTES] for at in range(0, len(raw), PIECE_BYTES)]
            out[i] = sum(len(bad(p)) - len(good(p)) for p in pieces) / (len(raw) + DAMPING_BYTES)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly damped logistic regression on one variable, by Newton's method."""
    spread = x.std() if len(x) and x.std() > 0 else 1.0
    design, w = np.column_stack([x / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 1e-2
        step = np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * w)
        w += step
        if abs(step).max() < 1e-8:
            break
    return float(w[0] / spread), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> CompressionModel:
    """Learn from documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    ``usable``, a condition on doc_id, sets labels aside. The documents are
    drawn by a hash of their id. Only their texts and labels are looked at.
    Without labels every score is a half.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.filter(F.col("quality").isin(0, 1)).filter(F.lit(True) if usable is None else usable)
    known = known.select("doc_id", "quality", F.xxhash64(F.lit("quality"), "doc_id").alias("draw"))
    for_dictionaries = F.pmod("draw", F.lit(5)) < 3
    drawn = known.filter(for_dictionaries & (F.col("quality") == 1)).orderBy("draw").limit(DICTIONARY_DOCS).union(
        known.filter(for_dictionaries & (F.col("quality") == 0)).orderBy("draw").limit(DICTIONARY_DOCS))
    texts = docs.select("doc_id", "text")
    sample = (texts.join(F.broadcast(drawn), "doc_id")  # at most 2 * DICTIONARY_DOCS rows
              .select("draw", "quality", F.substring("text", 1, DICTIONARY_CHARS).alias("text")).collect())
    good, bad = ("\n".join(r["text"] or "" for r in sorted(sample, key=lambda r: r["draw"]) if r["quality"] == q).encode()
                 for q in (1, 0))
    model = CompressionModel(good if len(good) >= 8 else b"", bad if len(bad) >= 8 else b"")
    others = known.filter(~for_dictionaries).orderBy("draw").limit(CURVE_DOCS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.differences(batch.column("text").to_pylist())),
                                              batch.column("quality").cast(pa.float64())], ["x", "y"])

    curve = (texts.join(F.broadcast(others), "doc_id").select("text", "quality")  # at most CURVE_DOCS rows
             .mapInArrow(compare, "x double, y double").toPandas())
    slope, offset = fit_curve(curve["x"].to_numpy(float), curve["y"].to_numpy(float))
    return CompressionModel(model.good, model.bad, slope, offset)


def with_score(docs: DataFrame, model: CompressionModel, name: str = "score") -> DataFrame:
    """Adds the score of each whole text; null counts as empty. A column of that name is replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column("text").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    docs = docs.drop(name)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, `{name}` double")


def held_out(parts: int, part: int) -> Column:
    """True for documents set aside for evaluation: the CRC-32 of their id's digits falls in ``part``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt without a fifth of the labels."""
    docs = documents(spark, data_dir)
    model = fit(docs, read_table(spark, data_dir, "labels"), ~held_out(5, 0))
    return with_score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
