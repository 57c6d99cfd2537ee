"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

``run`` applies the stages in order to the ``documents`` table of a folder.
Every stage is written as Parquet and read back as the next one's input, so a
failure repeats one stage at most. Documents without a doc_id are judged for
quality and encoded, but never count as copies or as benchmark passages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm import contamination, quality, repeats, simhash, word_bpe
from haze.llm.tables import documents, staged
from haze.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the labels of ``docs``."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    name = "quality_score"
    while name in docs.columns:
        name += "_"
    return quality.with_score(docs, model, name).filter(F.col(name) >= quality.ACCEPTED).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    others = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(staged(others, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without what already occurred earlier; documents of which nothing is left go.

    A character cut in two goes as a whole. ``n_chars`` follows the new text.
    """
    # The operator adds columns; other names keep those of the documents apart.
    names = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    cut = repeats.remove_repeats(docs.toDF(*names.values()))
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    out = cut.withColumn("text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(left))
    out = out.filter((F.col("n_removed") == 0) | (F.col("text") != ""))
    if size := names.get("n_chars"):
        out = out.withColumn(size, F.when(F.col("n_removed") == 0, F.col(size)).otherwise(
            F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*names.values()).toDF(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark, also slightly changed ones."""
    found = contamination.find_near_passages(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = staged(found.select("doc_id").distinct(), "contaminated-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ids and n_tokens of every document."""
    ranks = word_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return word_bpe.encode(docs, ranks).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
