"""Token-id files: every document's ids compressed on its own, with a shared dictionary.

A data set is a folder with two Parquet tables. ``dictionary`` has one row:
a zstandard dictionary trained on serialised id arrays, its SHA-256 and the
width of a stored id. ``blocks`` has one row per block of about a megabyte of
consecutive documents in ascending ``doc_id`` order: the joined frames, one
per document, and an index of document ids, offsets and token counts. One
short document is read by opening its block and decompressing its frame alone.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.llm.pretokens import char_classes, ragged_take, split
from haze.llm.tables import documents, slices
from haze.session import scratch_path, ship_package

END_ID = 0
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 8 << 20
SAMPLE_DOCS = 1000  # documents that the dictionary is trained on
SAMPLE_CHARS = 20_000  # of each
DICTIONARY_BYTES = 64 << 10
CACHED_WORDS = 300_000

BLOCKS = ("part int, part_start long, first_doc long, last_doc long, dictionary_hash string, "
          "doc_ids array<long>, offsets array<int>, counts array<int>, frames binary")


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


@functools.lru_cache(maxsize=1)
def library_classes() -> np.ndarray:
    """The classes of all characters in the library's own expressions."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return char_classes(lambda kind, text: "".join(
        found for found, _ in Split(Regex(f"[^{kind}]+"), "removed").pre_tokenize_str(text)))


class WordIds:
    """Ids of words, each encoded once while it stays in a bounded cache."""

    def __init__(self, definition: str):
        self.tokenizer = _tokenizer(definition)
        self.known: dict[bytes, list[int]] = {}
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and each text's number of ids.

        A text that spells out an added token, such as an end mark, goes to the
        library whole, which gives that token's id.
        """
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_words(texts)
        ids, counts = self._encode_words(pc.if_else(pa.array(whole), pa.scalar(None, texts.type), texts))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i in np.flatnonzero(whole):
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.array([len(p) for p in parts])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, per_text = split(texts, library_classes())
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        for i in range(0, len(new), 20_000):
            some = new[i:i + 20_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in some],
                                                       add_special_tokens=False)
            self.known.update(zip(some, (e.ids for e in encoded), strict=True))
        ids = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for y in ids for x in y), np.uint32, int(sizes.sum()))
        picks = coded.indices.to_numpy()
        total = np.concatenate(([0], np.cumsum(sizes[picks])))
        ends = total[np.cumsum(per_text)]
        return ragged_take(flat, np.cumsum(sizes) - sizes, sizes, picks), np.diff(ends, prepend=0)


def _with_end(ids: np.ndarray, counts: np.ndarray, dtype: str) -> Iterator[bytes]:
    at = 0
    for n in counts.tolist():
        yield np.append(ids[at:at + n], END_ID).astype(dtype).tobytes()
        at += n


def _train(docs: DataFrame, definition: str, dtype: str) -> bytes:
    """A dictionary from the ids of up to SAMPLE_DOCS documents, drawn by a hash of their id."""
    keys = [r[0] for r in docs.select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).collect()]
    texts = [r[0] for r in docs.filter(F.col("doc_id").isin(keys))
             .select(F.substring("text", 1, SAMPLE_CHARS)).limit(SAMPLE_DOCS).collect()]
    samples = list(_with_end(*WordIds(definition).encode(pa.array(texts, pa.string())), dtype))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: their own bytes serve
        return b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b"\0")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode ``text`` and store the ids of all documents, ascending by ``doc_id``.

    A null text counts as empty; every document ends with END_ID. Repeated
    rows are stored as often as they come.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    dtype = "<u2" if _tokenizer(definition).get_vocab_size() <= 1 << 16 else "<u4"
    dictionary = _train(docs, definition, dtype)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dtype, bytearray(dictionary))],
                          "dictionary_hash string, dtype string, dictionary binary"
                          ).coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((definition, dictionary))  # both of bounded size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, trained = shared.value
        words = WordIds(text)
        packer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(trained))
        part, before = TaskContext.get().partitionId(), 0
        schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("first_doc", pa.int64()),
                            ("last_doc", pa.int64()), ("dictionary_hash", pa.string()),
                            ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())),
                            ("counts", pa.list_(pa.int32())), ("frames", pa.binary())])
        keys, frames, sizes, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            return pa.RecordBatch.from_pylist([dict(
                part=part, part_start=before, first_doc=keys[0], last_doc=keys[-1], dictionary_hash=digest,
                doc_ids=keys, offsets=offsets, counts=sizes, frames=b"".join(frames))], schema)

        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                ids, counts = words.encode(piece.column("text"))
                for key, n, raw in zip(piece.column("doc_id").to_pylist(), counts.tolist(),
                                       _with_end(ids, counts, dtype), strict=True):
                    keys.append(key)
                    sizes.append(n + 1)
                    frames.append(packer.compress(raw))
                    held += len(frames[-1])
                    if held >= BLOCK_BYTES:
                        yield block()
                        before += sum(sizes)
                        keys, frames, sizes, held = [], [], [], 0
        if keys:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian 32-bit).

    Documents without a doc_id come first. With ``doc_ids``, only the blocks that can hold them are opened and only
    their frames are decompressed.
    """
    ship_package(spark)
    head = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per task that wrote blocks: few, whatever the number of documents.
    parts = (blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    wanted = None
    if doc_ids is not None:
        wanted = frozenset(doc_ids)
        low, high = (min(wanted), max(wanted)) if wanted else (0, -1)
        blocks = blocks.filter((F.coalesce("first_doc", F.lit(low)) <= high) & (F.col("last_doc") >= low))
    dictionary, dtype, digest = bytes(head["dictionary"]), head["dtype"], head["dictionary_hash"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError(f"block was written with dictionary {row['dictionary_hash']}, not {digest}")
                starts = np.cumsum([row["start"], *row["counts"]]).tolist()
                keep = [i for i, k in enumerate(row["doc_ids"]) if wanted is None or k in wanted]
                ids = [np.frombuffer(unpacker.decompress(row["frames"][row["offsets"][i]:row["offsets"][i + 1]]),
                                     dtype).astype("<u4").tobytes() for i in keep]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["doc_ids"][i] for i in keep], pa.int64()), pa.array([starts[i] for i in keep], pa.int64()),
                    pa.array([row["counts"][i] for i in keep], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before"))
    return (placed.select("start", "doc_ids", "offsets", "counts", "frames", "dictionary_hash")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents and list, from the files, where each document lies.

    Returns doc_id, start, n_tokens and ids_crc32 (of the little-endian
    unsigned 32-bit ids, the end id included).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
