"""Near-duplicates by SimHash fingerprints.

A fingerprint bit is 1 where more than half of a document's word shingles
have it in their XXH64 hash. Two documents are linked if their fingerprints
differ in few bits. To find such pairs without comparing all, fingerprints
are mapped to the bit counts of their two-bit segments. Between two of these
vectors the Manhattan distance never exceeds the number of differing bits.

Of three differing bits, at most one lies in one of the two halves. So each
half's vector is a grid cell, and near fingerprints are in the same cell or in
neighbours one step apart, for one half at least. Each pair found there is
then verified by counting its differing bits.

The joins merge sorted rows. Spark guesses the size of exploded rows from that
of the stored ones, many times too low, and would broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm.components import connected_components
from haze.llm.tables import documents, staged
from haze.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3  # the grid finds links of up to this many differing bits
SEED = 42
PAIRS = 0x55555555  # the lower bit of every two-bit segment
HALF_SEGMENTS = 16

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of one text; 0 if it has no words. A-Z count as a-z."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], np.uint64)
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and bits (long) of every document, whole texts; null counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), size) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def _cells(prints: DataFrame, steps: bool) -> DataFrame:
    """The grid cells of both halves, or, with ``steps``, those one bit count lower."""
    halves = prints.select("bits", "top", F.posexplode(F.array(
        F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("bits", 32))).alias("half", "cell"))
    # Bit counts of all two-bit segments at once: 2a + b less a is a + b.
    halves = halves.withColumn("cell", F.col("cell") - F.shiftright("cell", 1).bitwiseAND(F.lit(PAIRS)))
    if not steps:
        return halves
    lower = F.transform(F.sequence(F.lit(0), F.lit(HALF_SEGMENTS - 1)), lambda i: F.when(
        F.call_function("shiftrightunsigned", F.col("cell"), 2 * i).bitwiseAND(F.lit(3)) > 0,
        F.col("cell") - F.call_function("shiftleft", F.lit(1).cast("long"), 2 * i)))
    return halves.withColumn("cell", F.explode(F.array_compact(lower)))


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """(bits, component) for distinct fingerprints: those that chains of links join share a component.

    Fingerprints that differ inside one segment only are joined first, each to
    the smallest of its group. This knits dense clusters together with few
    links; the grid join then returns only links between different clusters.
    """
    segments = F.transform(F.sequence(F.lit(0), F.lit(2 * HALF_SEGMENTS - 1)), lambda i: F.struct(i.alias("i"), F.col(
        "bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(3).cast("long"), 2 * i))).alias("rest")))
    masked = prints.select("bits", F.explode(segments).alias("s")).select("bits", "s.i", "s.rest")
    groups = masked.groupBy("i", "rest").agg(F.min("bits").alias("least"), F.max("bits").alias("most")).filter("least <> most")
    inside = masked.join(groups.hint("merge"), ["i", "rest"]).filter("bits <> least").select(
        F.col("bits").alias("a"), F.col("least").alias("b"))
    clusters = connected_components(inside)
    tops = staged(prints.join(clusters.withColumnRenamed("node", "bits").hint("merge"), "bits", "left")
                  .select("bits", F.coalesce("component", "bits").alias("top")), "clusters")
    own = _cells(tops, False)
    other = own.select("half", "cell", F.col("bits").alias("bits2"), F.col("top").alias("top2")).hint("merge")
    near = (F.col("top") != F.col("top2")) & (_differing("bits", "bits2") <= MAX_BITS)
    same = own.join(other, (own.half == other.half) & (own.cell == other.cell) & (own.bits < other.bits2) & near)
    step = _cells(tops, True)
    beside = step.join(other, (step.half == other.half) & (step.cell == other.cell) & near)
    between = same.select("top", "top2").union(beside.select("top", "top2")).toDF("a", "b")
    joined = connected_components(between).withColumnRenamed("node", "top")
    return tops.join(joined.hint("merge"), "top", "left").select("bits", F.coalesce("component", "top").alias("component"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, bits and component_id, the smallest doc_id that links lead to, for every document.

    Documents without words have fingerprint 0 and are linked like any other.
    Repeated rows are returned as often as they come. Documents with equal
    fingerprints are one node, so copies cost nothing beyond their row.
    """
    prints = staged(fingerprints(docs, size), "fingerprints")
    nodes = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    components = nodes.join(link_fingerprints(nodes.select("bits")).hint("merge"), "bits")
    least = components.groupBy("component").agg(F.min("first").alias("component_id"))
    named = components.join(least.hint("merge"), "component").select("bits", "component_id")
    return prints.join(staged(named, "components").hint("merge"), "bits").select("doc_id", "bits", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
