"""SpotSigs: fingerprints from the words that follow common ones.

Very common words are anchors. The content words after an anchor form a chain,
up to the next anchor or to a fixed number of words; the start of a text counts
as an anchor. Words left over before the next anchor form further chains, so
tables, code and languages without known anchors are covered to their end. No
chain goes beyond a sentence or line, so an added word moves only the chains up
to there. The set of a document's chains is its signature set.

Two sets are compared by Jaccard similarity, which can't exceed the smaller
size over the larger. ``similar_documents`` uses this twice: sets are
partitioned by size so that only neighbouring partitions meet, and a set's
rarest chains are enough to find every partner.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.llm.tables import documents, staged

# Frequent function words of English, French, German and Spanish.
ANCHORS = ("the a an and of to in is was for on that with as it at by be are this or from "
           "le la les de des du un une et est en que qui dans pour au aux sur par il elle "
           "der die das und den dem ist ein eine von zu mit im auf für als auch sich nicht "
           "el los las del y se con no lo su al más como").split()
CHAIN_WORDS = 3
SIMILAR = 0.8
BLOCKS_PER_PARTITION = 2
_ANCHOR = r"(?:(?<=\s)|^)(?:" + "|".join(ANCHORS) + r")[.,;:!?]*(?=\s|$)"
# A stretch without words counts as one empty chain.
_CHAIN = rf"\S+(?:(?<![.!?])[^\S\n]+\S+){{0,{CHAIN_WORDS - 1}}}|^(?=\s*$)"


def signatures(text: Column) -> Column:
    """Sorted distinct hashes of a text's chains; null counts as empty. Never empty."""
    low = F.lower(F.coalesce(text, F.lit("")))
    chains = F.flatten(F.transform(F.split(low, _ANCHOR), lambda c: F.regexp_extract_all(c, F.lit(_CHAIN), F.lit(0))))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.xxhash64(c))))


def fingerprint(signature_set: Column) -> Column:
    """Text form of a signature set: its size and a digest of all its chains."""
    return F.concat_ws("-", F.size(signature_set), F.lower(F.lpad(F.hex(F.xxhash64(signature_set)), 16, "0")))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 if their sizes alone keep it below ``least``."""
    shared = F.size(F.array_intersect(a, b))
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    return F.when(bound < least, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def similar_documents(docs: DataFrame, least: float = SIMILAR) -> tuple[DataFrame, DataFrame]:
    """Documents whose signature sets have a similarity of ``least`` or more.

    Returns classes (doc_id, class_id: the smallest doc_id with an equal set)
    and pairs of classes (a, b, similarity), so copies are never expanded.
    """
    sets = staged(docs.select("doc_id", signatures(F.col("text")).alias("chains")), "signatures")
    classes = sets.select("doc_id", F.xxhash64("chains").alias("h"), F.size("chains").alias("n"))
    least_id = classes.groupBy("h", "n").agg(F.min("doc_id").alias("class_id"))
    classes = staged(classes.join(least_id, ["h", "n"]).select("doc_id", "class_id"), "signature-classes")
    firsts = sets.join(classes.filter("doc_id = class_id").select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
    each = firsts.select("doc_id", F.size("chains").alias("n"), F.explode("chains").alias("chain"))
    # Partners share one of the n - ceil(least * n) + 1 rarest chains of either.
    seen = each.groupBy("chain").agg(F.count("*").alias("seen"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("seen", "chain"))
    rare = each.join(seen, "chain").withColumn("rank", rank).filter(
        (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * least) + 1) & (F.col("seen") > 1))
    # Sizes of partners differ by a factor of 1 / least at most, so by one partition.
    rare = rare.withColumn("level", F.floor(F.log(F.col("n").cast("double")) / -math.log(least)))
    left = rare.select("chain", "level", F.col("doc_id").alias("a"), F.col("n").alias("n_a"))
    right = rare.select("chain", F.explode(F.array(F.col("level") - 1, F.col("level"), F.col("level") + 1)).alias("level"),
                        F.col("doc_id").alias("b"), F.col("n").alias("n_b"))
    close = (F.col("a") < F.col("b")) & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * least)
    pairs = left.join(right, ["chain", "level"]).filter(close).select("a", "b").distinct()
    compared = (pairs.join(firsts.toDF("a", "chains_a"), "a").join(firsts.toDF("b", "chains_b"), "b")
                .select("a", "b", likeness(F.col("chains_a"), F.col("chains_b"), least).alias("similarity")))
    return classes, compared.filter(F.col("similarity") >= least)


def with_next(docs: DataFrame, blocks: int) -> DataFrame:
    """doc_id, text and the text of the next document by descending doc_id; after the last comes the first.

    Documents are cut into ranges of doc_id, and each range also gets the first
    document of the range that follows it. So texts move once and no task holds
    more than a range. Repeated rows of one doc_id follow each other in any
    order. Rows without a doc_id have no place in the order; an empty text
    follows them.
    """
    everything = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts, unnamed = everything.filter("doc_id is not null"), everything.filter("doc_id is null").withColumn("next_text", F.lit(""))
    cuts = texts.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    block = F.aggregate(F.array(*map(F.lit, cuts)).cast("array<long>"), F.lit(0),
                        lambda n, cut: n + (F.col("doc_id") > cut).cast("int")) if cuts else F.lit(0)
    placed = texts.select(block.alias("block"), "doc_id", "text")
    tops = sorted((r["block"], r["top"]) for r in placed.groupBy("block").agg(F.max("doc_id").alias("top")).collect())
    if not tops:
        return unnamed
    # The highest document of a range follows the lowest of the range above it.
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    to_block = F.create_map(*(F.lit(x) for item in above.items() for x in item))
    extra = texts.filter(F.col("doc_id").isin(list(above))).select(to_block[F.col("doc_id")].alias("block"), "doc_id", "text")
    both = placed.withColumn("own", F.lit(True)).union(extra.withColumn("own", F.lit(False)))
    order = Window.partitionBy("block").orderBy(F.desc("own"), F.desc("doc_id"))
    followed = both.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit(""))).filter("own")
    return followed.select("doc_id", "text", "next_text").union(unnamed)


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How well fingerprints hold when the last third of a text gives way to another's beginning."""
    blocks = BLOCKS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.char_length("text")
    swapped = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - swapped), F.substring(F.col("next_text"), F.lit(1), swapped))
    own, changed, following = (signatures(F.col(c)) for c in ("text", "edited", "next_text"))
    rows = with_next(docs, blocks).withColumn("edited", edited).select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        own.alias("own"), changed.alias("changed"), following.alias("following"))
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                       fingerprint(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("following")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, with their likeness."""
    return edit_resistance(documents(spark, data_dir))
