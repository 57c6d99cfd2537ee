"""Splitting a corpus into shards of nearly equal bytes by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie side by
side. A sample of that order, drawn with a chance proportional to size, gives
splitters that cut it into many narrow ranges of about equal weight. The
weight of every range is then measured over all documents; a range that is
still too heavy (one text with very many copies) is subdivided by document
id. Consecutive ranges fill the shards, and slots number each shard's
documents without gaps. No task ever holds a whole shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.llm.tables import documents, staged

ROW_BYTES = 8  # what a document takes besides its text
SPLITTERS_PER_SHARD = 200
PARTS_PER_SHARD = 50  # a range above this share of a shard is subdivided
BIN_BITS = 12


def _bin(key: Column) -> Column:
    return F.shiftright(key, 64 - BIN_BITS)


def _splitters(keyed: DataFrame, ranges: int) -> DataFrame:
    """Ranges of the key, [low, high), whose number is at most ``ranges`` + 1.

    Every document draws a uniform number from its id; the smallest values of
    -ln(u) / size are a sample without replacement weighted by size.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("draw"), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sample = keyed.orderBy(-F.log(uniform) / F.col("size"), "key").limit(ranges).select("key").distinct()
    least = F.lit(-(1 << 63)).cast("long")
    lows = sample.select(F.col("key").alias("low")).union(
        keyed.sparkSession.range(1).select(least.alias("low"))).distinct()
    return lows.withColumn("high", F.lead("low").over(Window.orderBy("low")))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document, by bytes.

    A null text counts as empty. Repeated rows are placed as often as they
    come. Shards differ by a few hundredths of their size, or by one document
    where single documents are larger than that.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = staged(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard-keys")
    ranges = staged(_splitters(keyed, shards * SPLITTERS_PER_SHARD), "shard-splitters")
    last_bin = F.coalesce(_bin(F.col("high") - 1), F.lit((1 << BIN_BITS - 1) - 1))
    bins = ranges.select("low", "high", F.explode(F.sequence(_bin(F.col("low")).cast("int"), last_bin.cast("int"))).alias("bin"))
    # At most shards * SPLITTERS_PER_SHARD + 2 ** BIN_BITS rows, whatever the corpus.
    placed = (keyed.withColumn("bin", _bin(F.col("key")).cast("int")).join(F.broadcast(bins), "bin")
              .filter((F.col("key") >= F.col("low")) & (F.col("high").isNull() | (F.col("key") < F.col("high"))))
              .drop("bin", "high"))

    # Weights of the ranges, then of the parts that overfull ranges are cut into.
    # Both tables hold at most some hundred rows per shard.
    whole = Window.partitionBy()
    weights = placed.groupBy("low").agg(F.sum("size").alias("bytes"))
    parts = weights.select("low", F.ceil(F.col("bytes") * (shards * PARTS_PER_SHARD) / F.sum("bytes").over(whole)).alias("parts"))
    divided = (placed.join(F.broadcast(parts), "low")
               .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.col("parts"))).drop("parts"))
    cells = divided.groupBy("low", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    middle = F.sum("bytes").over(Window.orderBy("low", "part")) - F.col("bytes") / 2
    cells = cells.withColumn("shard", F.least(F.floor(middle * shards / F.sum("bytes").over(whole)), F.lit(shards - 1)).cast("int"))
    cells = cells.select("low", "part", "shard", (
        F.sum("rows").over(Window.partitionBy("shard").orderBy("low", "part")) - F.col("rows")).alias("before"))
    slot = F.row_number().over(Window.partitionBy("low", "part").orderBy("doc_id")) - 1 + F.col("before")
    return (divided.join(F.broadcast(cells), ["low", "part"])
            .select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Store the documents, each in the folder of its shard. ``doc_id`` must name one row."""
    where = assign_shards(docs, shards).select("doc_id", "shard")
    docs.join(where, "doc_id").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, sizes near equal; no shard is reserved for growth."""
    return assign_shards(documents(spark, data_dir), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
