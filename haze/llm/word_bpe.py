"""Byte-level BPE over a corpus with every distinct word encoded once.

1. Texts are split into words. Per block of text, each document keeps the
   positions of its words as numbers into the block's list of distinct words.
2. The words are dealt out by their hash over the whole corpus. Whoever gets a
   word encodes it once, however many blocks hold it, and sends its ids back.
3. Each block puts the ids in place of the word numbers, by position.

Words and numbers travel packed, a block and bucket at a time, so the shuffle
moves about half a byte for every byte of text. Splitting is cheap beside
that, so steps 1 and 2 each split the texts instead of storing the positions.
A block is named by a digest of its documents and words, which ties the two
together. Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm.pretokens import char_classes, ragged_take, split
from haze.llm.tables import documents, slices
from haze.session import ship_package

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BLOCK_BYTES = 16 << 20  # text whose words share one list
SLICE_BYTES = 4 << 20
IDS_AT_ONCE = 1 << 20
CACHED_WORDS = 300_000
POSITIONS = -1  # bucket number of the rows that hold documents

PACKED = "block long, bucket int, doc_ids array<long>, counts array<int>, data binary"
_PACKED = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                     ("counts", pa.list_(pa.int32())), ("data", pa.binary())])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: one base64 token and its id a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@functools.lru_cache(maxsize=1)
def library_classes() -> np.ndarray:
    """The classes of all characters in the library's own expressions."""
    import tiktoken

    single = {bytes([b]): b for b in range(256)}
    return char_classes(lambda kind, text: bytes(tiktoken.Encoding(
        "characters", pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(text)).decode())


@functools.lru_cache(maxsize=1)
def _encoding(raw: bytes):
    import pickle

    import tiktoken

    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=pickle.loads(raw), special_tokens={})


def _pack(values: np.ndarray, more: bytes = b"") -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(
        len(values).to_bytes(4, "little") + values.astype("<u4").tobytes() + more)


def _unpack(data: bytes) -> tuple[np.ndarray, bytes]:
    raw = zstandard.ZstdDecompressor().decompress(data)
    end = 4 + 4 * int.from_bytes(raw[:4], "little")
    return np.frombuffer(raw[4:end], "<u4"), raw[end:]


class _Block:
    """Distinct words of some text and, for each document, its words as numbers."""

    def __init__(self):
        self.bytes = 0
        self.words: dict[bytes, int] = {}
        self.keys: list[int] = []
        self.counts: list[np.ndarray] = []
        self.picks: list[np.ndarray] = []

    def add(self, piece: pa.RecordBatch) -> None:
        words, counts = split(piece.column("text"), library_classes())
        coded = words.dictionary_encode()
        number = self.words
        ids = np.fromiter((number.setdefault(w, len(number)) for w in coded.dictionary.to_pylist()),
                          np.uint32, len(coded.dictionary))
        self.picks.append(ids[coded.indices.to_numpy()])
        self.keys += piece.column("doc_id").to_pylist()
        self.counts.append(counts)
        self.bytes += piece.column("text").nbytes

    def rows(self, buckets: int, positions: bool) -> Iterator[pa.RecordBatch]:
        """One row with the documents, or one per bucket of words; words are numbered in bucket order."""
        words = list(self.words)
        of = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int32, len(words))
        order = np.argsort(of, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[order] = np.arange(len(words), dtype=np.uint32)
        picks = place[np.concatenate(self.picks)] if len(words) else np.zeros(0, np.uint32)
        digest = hashlib.blake2b(repr(self.keys).encode(), digest_size=8)
        digest.update(b"\0".join(words))
        digest.update(picks)
        name = int.from_bytes(digest.digest(), "little", signed=True)

        def row(bucket: int, keys: list, counts: list, data: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(
                block=name, bucket=bucket, doc_ids=keys, counts=counts, data=data)], _PACKED)

        if positions:
            yield row(POSITIONS, self.keys, np.concatenate(self.counts).tolist(), _pack(picks))
            return
        edges = np.searchsorted(of[order], np.arange(buckets + 1))
        for bucket in np.flatnonzero(np.diff(edges)).tolist():
            some = [words[i] for i in order[edges[bucket]:edges[bucket + 1]]]
            yield row(bucket, [], [], _pack(np.fromiter(map(len, some), np.uint32, len(some)), b"".join(some)))


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and ids (array<int>) of every document; null counts as empty text.

    Repeated rows give repeated results; other columns are left out. ``docs``
    is read twice and must give the same rows in the same order each time, as
    stored tables do.
    """
    import pickle

    spark = docs.sparkSession
    ship_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = spark.sparkContext.broadcast(pickle.dumps(ranks))  # bounded by the vocabulary

    def to_blocks(batches: Iterator[pa.RecordBatch], positions: bool) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                block.add(piece)
                if block.bytes >= BLOCK_BYTES:
                    yield from block.rows(buckets, positions)
                    block = _Block()
        if block.keys:
            yield from block.rows(buckets, positions)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _encoding(table.value), {}
        for batch in batches:
            for row in batch.to_pylist():
                sizes, joined = _unpack(row["data"])
                ends = np.cumsum(sizes, dtype=np.int64).tolist()
                ids = []
                for a, b in zip([0, *ends], ends, strict=False):
                    word = joined[a:b]
                    if word not in known:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        known[word] = encoding.encode_ordinary(word.decode("utf-8"))
                    ids.append(known[word])
                counts = np.fromiter(map(len, ids), np.uint32, len(ids))
                flat = np.fromiter((x for y in ids for x in y), "<u4", int(counts.sum()))
                yield pa.RecordBatch.from_pylist([row | {"data": _pack(counts, flat.tobytes())}], _PACKED)

    def in_place(rows: pa.Table) -> pa.Table:
        """One block: its words' ids, in bucket order, put where the documents have the words."""
        parts = {r["bucket"]: r["data"] for r in rows.to_pylist() if r["bucket"] != POSITIONS}
        parts = [_unpack(parts[bucket]) for bucket in sorted(parts)]
        sizes = np.concatenate([np.zeros(0, np.int64), *(c.astype(np.int64) for c, _ in parts)])
        flat = np.frombuffer(b"".join(ids for _, ids in parts), "<u4").astype(np.int32)
        starts = np.cumsum(sizes) - sizes
        out = [pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})]
        for r in rows.filter(pc.equal(rows["bucket"], POSITIONS)).to_pylist():  # more than one if blocks are equal
            picks = _unpack(r["data"])[0]
            if len(picks) and picks.max() >= len(sizes):
                raise ValueError("the documents changed between two reads; store them first")
            per_text = np.cumsum(np.concatenate(([0], r["counts"])).astype(np.int64))
            at = 0
            while at < len(r["doc_ids"]):
                end = max(at + 1, int(np.searchsorted(per_text, per_text[at] + IDS_AT_ONCE, "right")) - 1)
                some = picks[per_text[at]:per_text[end]]
                ends = np.concatenate(([0], np.cumsum(sizes[some])))[per_text[at:end + 1] - per_text[at]]
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ragged_take(flat, starts, sizes, some)))
                out.append(pa.table({"doc_id": pa.array(r["doc_ids"][at:end], pa.int64()), "ids": ids}))
                at = end
        return pa.concat_tables(out)

    texts = docs.select("doc_id", "text")
    words = (texts.mapInArrow(lambda batches: to_blocks(batches, False), PACKED)
             .repartition(buckets, "bucket").mapInArrow(encode_words, PACKED))
    return (texts.mapInArrow(lambda batches: to_blocks(batches, True), PACKED).union(words)
            .groupBy("block").applyInArrow(in_place, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, by the table of token bytes."""
    spark = encoded.sparkSession
    ship_package(spark)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = spark.sparkContext.broadcast(tokens)

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.frombuffer(b"".join(table.value), np.uint8)
        sizes = np.fromiter(map(len, table.value), np.int64, len(table.value))
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            ids = batch.column("ids")
            for at in range(0, len(ids), 500):
                some = ids.slice(at, 500)
                picks = some.flatten().to_numpy()
                ends = np.concatenate(([0], np.cumsum(sizes[picks])))
                counts = np.cumsum(np.concatenate(([0], some.value_lengths().to_numpy(zero_copy_only=False))))
                raw = ragged_take(flat, starts, sizes, picks)
                decoded = pa.Array.from_buffers(pa.binary(), len(some), [
                    None, pa.py_buffer(ends[counts].astype(np.int32)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays([*batch.slice(at, 500).columns, decoded],
                                                 [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema) + ", decoded binary"
    return encoded.mapInArrow(join_bytes, schema)


def encoded_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids and of the bytes they decode to."""
    ranks = read_ranks(ranks_file)
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with the multilingual ranks and decode them again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoded_digests(documents(spark, data_dir), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
