"""Ranked lexical search of many queries at once by blocked matrix multiplication.

The words that a block of queries uses are numbered. One pass over the
documents counts just these words. Dense tiles, query weights times document
impacts, are then multiplied in double precision. Both hold whole numbers and
no partial sum reaches 2 ** 53, so every score is exact. Each task keeps the
best documents per query, ties by doc_id, and Spark ranks what the tasks kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.llm.contamination import words
from haze.llm.tables import documents, staged
from haze.session import ship_package
from haze.sources.tables import read_table

TOP = 20
BLOCK_WORDS, BLOCK_QUERIES = 20_000, 1_000  # what one block of queries holds on average
TILE_WORDS, TILE_DOCS = 2_048, 1_024
IMPACT_BOUND = 1_000_000  # no impact reaches this
LENGTH_SHARE = 25  # how far, in percent, a document's length counts

# Bytes of words to themselves, A-Z to small letters, all other ASCII to blanks.
WORD_BYTES = bytes(b if b > 127 or bytes([b]).isalnum() else 32 for b in bytes(range(256)).lower())


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms (all words), terms and counts (of words in ``numbers``) of every document."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").encode().translate(WORD_BYTES).split()
                known = Counter(map(numbers.get, found))
                known.pop(None, None)
                sizes.append(len(found))
                terms.append(list(known.keys()))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def multiply_exactly(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """weights @ impacts as 64-bit integers; weights of any size are split so that no sum reaches 2 ** 53."""
    most = (2**53 - 1) // (IMPACT_BOUND * max(weights.shape[1], 1))
    total, left = np.zeros((len(weights), impacts.shape[1]), np.int64), weights
    while left.any():
        part = np.minimum(left, most)
        total += (part.astype(float) @ impacts).astype(np.int64)
        left = left - part
    return total


def keep_best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` entries of every query by falling score, then rising doc."""
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < top
    return query[kept], score[kept], doc[kept]


def _best_documents(postings: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """(query: row of ``weights``, doc_id, score): every task's best documents."""
    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (batch.slice(i, TILE_DOCS) for i in range(0, batch.num_rows, TILE_DOCS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(weights), np.int64)  # a document below this score cannot enter
        for tile in tiles(batches):
            docs, sizes = (tile.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n_terms"))
            lengths = tile.column("terms").value_lengths().to_numpy(zero_copy_only=False)
            terms, counts = (tile.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
            at = np.repeat(np.arange(len(docs)), lengths)
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * n_docs // n_terms
            impact = 1_000_000_000 * counts // (1_000 * counts + 12 * norm[at])
            scores = np.zeros((len(weights), len(docs)), np.int64)
            for begin in range(0, weights.shape[1], TILE_WORDS):
                part = weights[:, begin:begin + TILE_WORDS]
                dense, inside = np.zeros((part.shape[1], len(docs))), (terms >= begin) & (terms < begin + TILE_WORDS)
                dense[terms[inside] - begin, at[inside]] = impact[inside]
                scores += multiply_exactly(part, dense)
            query, place = np.nonzero(scores >= least[:, None])
            found = query, scores[query, place], docs[place]
            best = keep_best(*(np.concatenate(pair) for pair in zip(best, found)), top)
            full = np.bincount(best[0], minlength=len(weights)) == top
            last = np.searchsorted(best[0], np.arange(len(weights)), "right") - 1
            least[full] = best[1][last[full]]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(best[2]), pa.array(best[1])], ["query", "doc_id", "score"])

    return postings.mapInArrow(run, "query long, doc_id long, score long")


def _search_block(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """(item, doc_id, score) for one block of queries (item, term, repeats), of bounded size."""
    rows = queries.collect()
    items = sorted({r["item"] for r in rows})
    row_of = {item: i for i, item in enumerate(items)}
    numbers = {term: i for i, term in enumerate(sorted({r["term"].encode() for r in rows}))}
    counted = staged(count_terms(docs, numbers), "term-counts")
    size = counted.filter("n_terms > 0").agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs = size["docs"]
    holding = np.zeros(len(numbers))
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per numbered word
        holding[r["term"]] = r["count"]
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding]
    weights = np.zeros((len(items), len(numbers)), np.int64)
    for r in rows:
        term = numbers[r["term"].encode()]
        weights[row_of[r["item"]], term] = weight[term] * r["repeats"]
    postings = counted.filter("size(terms) > 0 and doc_id is not null")
    best = _best_documents(postings, weights, n_docs, size["terms"] or 1, top)
    named = docs.sparkSession.createDataFrame(list(enumerate(items)), "query long, item long")
    return best.join(named, "query").select("item", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents for each row of ``queries``.

    Equal scores rank by doc_id; documents without any word of the query are
    left out. Null and empty texts have no words, as documents and as queries.
    Equal queries count once; one item_id with two texts is ranked for each.
    A document without a doc_id counts in the statistics but is not returned.
    """
    items = staged(queries.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()), "queries")
    terms = staged(items.select("item", F.explode(words(F.col("text"))).alias("term"))
                   .groupBy("item", "term").agg(F.count("*").alias("repeats")), "query-terms")
    size = terms.agg(F.count("*").alias("words"), F.count_distinct("item").alias("items")).first()
    blocks = max(1, math.ceil(size["words"] / BLOCK_WORDS), math.ceil(size["items"] / BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = reduce(DataFrame.union, (_search_block(docs, terms.filter(block == b), top) for b in range(blocks)))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = staged(found.withColumn("rank", rank).filter(F.col("rank") <= top), "best-documents")
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most, by the words they share."""
    return search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
