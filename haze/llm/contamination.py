"""Finding benchmark passages in a corpus through a positional inverted index.

The index stores, for every word that some benchmark item uses, where the
documents have it. A window is a run of consecutive words of one item. For
each window the two rarest words are looked up first; their positions, less
their offsets in the item, must agree on where the item would begin. Only at
those places are the postings of all other words intersected, which gives
exact matches.

Proximity matches come from the same postings: most words of a window, about
where they should be. They also find passages in which words were added, left
out or replaced. As some words may be missing, the search begins at more of a
window's rarest words, of which no more may be missing than of the window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.llm.tables import documents, staged
from haze.sources.tables import read_table

WINDOW_WORDS = 10
WORDS_PER_MISS = 5  # a proximity match may lack one word in so many of a window
SLACK = 2  # and its words may be shifted against each other by so many positions
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all ASCII but digits and small letters


def words(text: Column) -> Column:
    """Words of a text: digits, letters and everything beyond ASCII; A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")


def _item_words(items: DataFrame) -> DataFrame:
    """One row per word of each distinct item: item, name, at, length, term."""
    text = F.coalesce("text", F.lit(""))
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), text.alias("text")).distinct()
    split = named.select(F.xxhash64("name", "text").alias("item"), "name", words(F.col("text")).alias("words"))
    return split.select("item", "name", F.size("words").alias("length"), F.posexplode("words").alias("at", "term"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (doc_id, at, term) of the words in ``terms``; ``term`` is null in a
    document's closing row, whose ``at`` is its number of words."""
    split = docs.select("doc_id", F.concat(words(F.coalesce("text", F.lit(""))), F.array(F.lit(""))).alias("words"))
    found = split.select("doc_id", F.posexplode("words").alias("at", "term"))
    return (found.join(terms.withColumn("known", F.lit(True)), "term", "left")
            .filter(F.col("known") | (F.col("term") == ""))
            .select("doc_id", "at", F.nullif("term", F.lit("")).alias("term")))


def _indexed(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words of all items and the index of the documents that have them."""
    item_words = staged(_item_words(items), "item-words")
    return item_words, staged(build_index(docs, staged(item_words.select("term").distinct(), "item-terms")), "postings")


def _starts(need: Column) -> Column:
    """The first words of all windows that hold the word ``at``."""
    return F.explode(F.sequence(F.greatest(F.col("at") - need + 1, F.lit(0)), F.least(F.col("at"), F.col("length") - need)))


def _rarest(item_words: DataFrame, postings: DataFrame, window: int, number: Column) -> DataFrame:
    """The ``number`` rarest words of every window (item, length, at, term), where the search begins."""
    seen = postings.groupBy("term").agg(F.count("*").alias("seen"))
    ranked = item_words.join(seen, "term", "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    need = F.least(F.col("length"), F.lit(window))
    starts = ranked.select("*", _starts(need).alias("start"))
    rank = F.row_number().over(Window.partitionBy("item", "start").orderBy("seen", "at"))
    return staged(starts.withColumn("rank", rank).filter(F.col("rank") <= number).select("item", "length", "at", "term").distinct(),
                  "anchors")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """All places where ``window`` consecutive words of an item stand in a document.

    Returns the matches (doc_id, name, first, last: word positions) and the
    documents' sizes (doc_id, n_words). An item with fewer words must occur
    whole; one without words never matches. Null texts have no words. Equal
    items count once, and so do repeated rows of a document. Documents without a
    doc_id never match.
    """
    item_words, index = _indexed(docs, items)
    sizes = index.filter(F.col("term").isNull()).select("doc_id", F.col("at").alias("n_words"))
    postings = index.filter(F.col("term").isNotNull())
    need = F.least(F.col("length"), F.lit(window))
    anchors = _rarest(item_words, postings, window, F.lit(2))
    begin = (F.col("p.at") - F.col("a.at")).alias("begin")
    candidates = (postings.alias("p").join(anchors.alias("a"), "term").select("doc_id", "item", "length", begin)
                  .groupBy("doc_id", "item", "begin", "length").agg(F.count("*").alias("found"))
                  .filter(F.col("found") >= F.least(F.col("length"), F.lit(window), F.lit(2)))
                  .select("doc_id", "item", "begin"))

    # All other words, only where an item may begin.
    expected = (staged(candidates, "candidates").join(item_words, "item")
                .select("doc_id", "item", "name", "begin", "length", (F.col("begin") + F.col("at")).alias("at"), "term"))
    hits = expected.join(postings, ["doc_id", "at", "term"])
    place = Window.partitionBy("doc_id", "item", "begin").orderBy("at")
    runs = (hits.withColumn("run", F.col("at") - F.dense_rank().over(place))
            .groupBy("doc_id", "item", "name", "begin", "length", "run")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .filter(F.col("last") - F.col("first") + 1 >= need))
    return runs.select("doc_id", "name", "first", "last"), sizes


def _stands(stretch: Column, terms: Column, need: Column, enough: Column) -> Column:
    """Whether ``enough`` of a window's words stand in a stretch with 2 * SLACK words to spare.

    For one of the first SLACK + 1 places, each word that counts stands there plus
    its place in the window, or up to SLACK further. Neither a word of the window
    nor one of the stretch counts twice.
    """
    def holds(first: int) -> Column:
        met = F.filter(F.sequence(F.lit(0), need - 1), lambda i: F.array_contains(
            F.slice(stretch, i + first + 1, F.lit(SLACK + 1)), F.get(terms, i)))
        used = F.filter(F.sequence(F.lit(0), need + SLACK - 1), lambda i: F.array_contains(
            F.slice(terms, F.greatest(i - SLACK, F.lit(0)) + 1, F.least(i, F.lit(SLACK)) + 1), F.get(stretch, i + first)))
        return (F.size(met) >= enough) & (F.size(used) >= enough)

    return reduce(Column.__or__, map(holds, range(SLACK + 1)))


def find_near_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents and items (doc_id, name) with a proximity match, which every exact match is too.

    Of some ``window`` consecutive words (64 at most) of an item, all but one in
    WORDS_PER_MISS stand in the document, in places that differ from those in
    the item by the same number, give or take SLACK in all. Items with fewer
    words are one window. Null texts have no words; documents without a doc_id
    never match.
    """
    if not 0 < window <= 64:
        raise ValueError("a window has 1 to 64 words")
    item_words = staged(_item_words(items), "item-words")
    texts = staged(docs.filter(F.col("doc_id").isNotNull())
                   .select("doc_id", F.array_join(words(F.coalesce("text", F.lit(""))), " ").alias("text")), "word-texts")
    # Dealing out texts by document keeps their postings together, so that only texts are shuffled.
    by_document = texts.repartition("doc_id").select("doc_id", F.split("text", " ").alias("words"))
    need = F.least(F.col("length"), F.lit(window))
    misses = F.floor(need / WORDS_PER_MISS).cast("int")

    # The words looked up first become bits by their place in the item; no two of a window share one.
    used = texts.select(F.explode(F.split("text", " ")).alias("term")).join(item_words.select("term").distinct(), "term", "left_semi")
    anchors = _rarest(item_words, used, window, misses + 2).withColumn("bit", F.expr("shiftleft(1L, at % 64)"))
    windows = staged(item_words.join(anchors.select("item", "at", "bit"), ["item", "at"], "left")
                     .select("*", _starts(need).alias("start")).groupBy("item", "name", "length", "start")
                     .agg(F.bit_or("bit").alias("sought"), F.sort_array(F.collect_list(F.struct("at", "term")))["term"].alias("terms")),
                     "windows")

    # Begins that differ by SLACK at most share a band; each band spans 2 * SLACK + 1 of them.
    width = SLACK + 1
    begin = F.col("p.at") - F.col("a.at")
    bands = F.array_distinct(F.array(*(F.floor(b / width).cast("int") for b in (begin, begin + SLACK))))
    postings = by_document.select("doc_id", F.posexplode("words").alias("at", "term"))
    found = (postings.alias("p").join(anchors.alias("a"), "term")
             .select("doc_id", "item", "length", "bit", F.explode(bands).alias("band"))
             .groupBy("doc_id", "item", "length", "band").agg(F.bit_or("bit").alias("found"))
             .filter(F.bit_count("found") >= F.least("length", F.lit(2))))
    # Of the words looked up, a window may lack no more than of its words in all.
    met = F.bit_count(F.col("sought").bitwiseAND(F.col("found")))
    places = (found.join(windows.select("item", "start", "sought"), "item")
              .filter((met > 0) & (met >= F.bit_count("sought") - misses))
              .select("doc_id", "item", "start", "band"))

    # All words of the window, only where it may stand.
    first = F.col("band") * width + F.col("start") - SLACK
    stretch = F.transform(F.sequence(F.lit(0), need + 2 * SLACK - 1), lambda i: F.get("words", first + i))
    matches = (staged(places, "near-places").join(windows.drop("sought"), ["item", "start"]).join(by_document, "doc_id")
               .filter(F.exists(F.array(stretch), lambda s: _stands(s, F.col("terms"), need, need - misses))))
    return matches.select("doc_id", "name").distinct()


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from."""
    matches, sizes = find_passages(docs, items, window)
    matches = staged(matches, "passages")
    n_hit = (matches.select("doc_id", F.explode(F.sequence("first", "last")).alias("at"))
             .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    found = matches.groupBy("doc_id").agg(F.sort_array(F.collect_set("name")).alias("items"))
    out = sizes.join(n_hit, "doc_id", "left").join(found, "doc_id", "left")
    names = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                      F.size(names).cast("long").alias("n_items"),
                      F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                      (n_hit > 0).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return contamination_report(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
