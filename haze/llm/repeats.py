"""Removing passages that already occurred earlier in the corpus, byte for byte.

A byte goes if some string of WIDTH bytes that covers it also starts earlier:
in a document with a smaller id, or further up in the same one. To decide this
without sorting every suffix of the corpus, texts are first thinned out:

1. Every window of WIDTH bytes has a mark, the smallest hash among its 32-byte
   strings. Equal windows have equal marks, and neighbours mostly share
   theirs, so a run of windows with one mark is a single row.
2. Runs are dealt out by mark. A run whose whole surroundings occurred before
   is a repeat. A mark found once only is unique. What is left are runs that
   share a mark but differ around it, at the edges of repeated passages.
3. The suffixes that start in those runs are sorted with a difference cover,
   mark by mark, which finds exactly the windows that occurred before. Where a
   passage is in very many documents, one mark has too many runs for a task;
   their windows are compared by digest instead, which Spark spreads out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm.suffix_sort import repeated
from haze.llm.tables import documents, slices, staged, utf8_parts
from haze.session import ship_package

WIDTH = 100
MARK_BYTES = 32
RUN_WINDOWS = WIDTH - MARK_BYTES + 1
SLICE_BYTES = 1 << 20
BLOCK_RUNS = 1 << 19
SORT_BYTES = 2 << 20  # text whose suffixes are sorted together
BUCKETS_PER_PARTITION = 4
HELD_RUNS = 1 << 21  # runs a task gathers before it passes on those of crowded marks
CROWDED_RUNS = 20_000  # of one mark

RUN = (("mark", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("windows", "<i4"))
Runs = dict[str, np.ndarray]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the MARK_BYTES bytes at every position, by doubling."""
    h = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[raw]
    size = 1
    while size < MARK_BYTES:
        h = h[:-size] * np.uint64(0xBF58476D1CE4E5B9) + _mix(h[size:])
        size *= 2
    return _mix(h)


def find_runs(doc_ids: np.ndarray, texts: pa.Array) -> Runs:
    """Runs of windows with one mark, RUN_WINDOWS at most, in all texts of at least WIDTH bytes."""
    data, offsets = utf8_parts(texts)
    raw = np.frombuffer(data, np.uint8)
    if len(raw) < WIDTH:
        return {name: np.zeros(0, kind) for name, kind in RUN}
    hashes = _hashes(raw)
    least, size, span = hashes, 1, WIDTH - MARK_BYTES + 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
    # Windows that reach into the next text don't count.
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)[:len(least)]
    valid = np.arange(len(least)) + WIDTH <= offsets[1:][owner]
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (valid[1:] != valid[:-1])
    # A run also ends where its mark leaves the window, though the same string
    # may follow: so text that repeats itself has equal runs.
    change[1:] |= hashes[:len(least) - 1] == least[:-1]
    start = np.flatnonzero(change)
    windows = np.diff(np.append(start, len(least)))
    start, windows = start[valid[start]], windows[valid[start]]
    reach = windows + WIDTH - 1 - MARK_BYTES
    content = windows.astype(np.uint64)
    for step in range(0, RUN_WINDOWS + WIDTH, MARK_BYTES):
        content = _mix(content * np.uint64(0x94D049BB133111EB) + hashes[start + np.minimum(step, reach)])
    own = owner[start]
    return {"mark": least[start], "content": content, "doc": doc_ids[own],
            "start": (start - offsets[own]).astype(np.int32), "windows": windows.astype(np.int32)}


def first_runs(runs: Runs) -> tuple[Runs, Runs]:
    """The earliest run of each content, and the runs that repeat one."""
    order = np.lexsort((runs["start"], runs["doc"], runs["content"]))
    runs = {k: v[order] for k, v in runs.items()}
    content = runs["content"]
    first = np.ones(len(content), bool)
    first[1:] = content[1:] != content[:-1]
    head = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = (runs["doc"] != runs["doc"][head]) | (runs["start"] != runs["start"][head])
    return {k: v[first] for k, v in runs.items()}, {k: v[later] for k, v in runs.items()}


def _joined(parts: list[Runs]) -> Runs:
    return {name: np.concatenate([np.zeros(0, kind), *(p[name] for p in parts)]) for name, kind in RUN}


def _pack(runs: Runs) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(runs[k].astype(kind).tobytes() for k, kind in RUN))


def _unpack(data: bytes) -> Runs:
    raw, out, at = zstandard.ZstdDecompressor().decompress(data), {}, 0
    n = len(raw) // sum(np.dtype(kind).itemsize for _, kind in RUN)
    for name, kind in RUN:
        out[name] = np.frombuffer(raw, kind, n, at)
        at += out[name].nbytes
    return out


SPANS = "doc_id long, first int, last int, mark long"


def _spans(runs: Runs, marked: bool) -> pa.RecordBatch:
    """Bytes from ``first`` to before ``last``; neighbouring repeats become one span."""
    order = np.lexsort((runs["start"], runs["doc"]))
    doc, first = runs["doc"][order], runs["start"][order]
    last = first + runs["windows"][order] + WIDTH - 1
    mark = pa.nulls(0, pa.int64())
    if marked:
        mark = pa.array(runs["mark"][order].view(np.int64))
    elif len(doc):
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (first[1:] > last[:-1])
        last = last[np.append(np.flatnonzero(new)[1:], len(doc)) - 1]
        doc, first = doc[new], first[new]
        mark = pa.nulls(len(doc), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), mark],
                                      ["doc_id", "first", "last", "mark"])


def _thin_out(texts: DataFrame) -> DataFrame:
    """Repeated spans (mark null) and those whose suffixes are still to be sorted (mark set)."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Runs] = []

        def rows() -> Iterator[pa.RecordBatch]:
            # Of equal runs only the earliest travels; the others are repeats already.
            first, later = first_runs(_joined(parts))
            bucket = (first["mark"] % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((first["mark"], bucket))
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(edges)).tolist():
                some = order[edges[b]:edges[b + 1]]
                yield pa.RecordBatch.from_pylist([{"bucket": b, "known": False, "data": _pack({k: v[some] for k, v in first.items()})}])
            if len(later["doc"]):
                yield pa.RecordBatch.from_pylist([{"bucket": int(later["mark"][0] % np.uint64(buckets)), "known": True, "data": _pack(later)}])

        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                parts.append(find_runs(piece.column("doc_id").to_numpy(), piece.column("text")))
                if sum(len(p["doc"]) for p in parts) >= BLOCK_RUNS:
                    yield from rows()
                    parts = []
        if parts:
            yield from rows()

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Runs] = []
        now, limit = None, HELD_RUNS
        crowded = np.zeros(0, np.uint64)

        def rows(least: int) -> Iterator[pa.RecordBatch]:
            """Pass on repeats and the runs of marks with ``least`` or more; ``parts`` keeps the others."""
            nonlocal parts, crowded
            first, later = first_runs(_joined(parts))
            yield _spans(later, False)
            marks, of, times = np.unique(first["mark"], return_inverse=True, return_counts=True)
            shared = (times >= least) | np.isin(marks, crowded)
            yield _spans({k: v[shared[of]] for k, v in first.items()}, True)
            crowded = np.union1d(crowded, marks[shared])
            parts = [{k: v[~shared[of]] for k, v in first.items()}]

        for batch in batches:
            for row in batch.to_pylist():
                if row["known"]:
                    yield _spans(_unpack(row["data"]), False)
                    continue
                if row["bucket"] != now and parts:
                    yield from rows(2)
                    parts, limit, crowded = [], HELD_RUNS, crowded[:0]
                now = row["bucket"]
                parts.append(_unpack(row["data"]))
                if sum(len(p["doc"]) for p in parts) > limit:
                    yield from rows(CROWDED_RUNS)
                    limit = HELD_RUNS + 2 * len(parts[0]["doc"])
        if parts:
            yield from rows(2)

    return (texts.mapInArrow(deal, "bucket long, known boolean, data binary")
            .repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(resolve, SPANS))


def _sorted_suffixes(texts: DataFrame, open_spans: DataFrame) -> DataFrame:
    """Spans whose windows all start earlier too, found by sorting the suffixes of each mark.

    Marks with more than CROWDED_RUNS runs go to ``_compared_windows``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                doc, first, mark, data = [], [], [], []
                for row in piece.to_pylist():
                    raw = (row["text"] or "").encode()
                    for s in row["spans"]:
                        doc.append(row["doc_id"])
                        first.append(s["first"])
                        mark.append(s["mark"])
                        data.append(raw[s["first"]:s["last"]])
                yield pa.RecordBatch.from_arrays([pa.array(mark, pa.int64()), pa.array(doc, pa.int64()), pa.array(first, pa.int32()),
                                                  pa.array(data, pa.binary())], ["mark", "doc_id", "first", "data"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(table: pa.Table) -> pa.RecordBatch:
            sizes = np.fromiter(map(len, table["data"].to_pylist()), np.int64, len(table))
            text = np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8)
            windows = sizes - WIDTH + 1
            shift = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            suffixes = np.repeat(np.cumsum(sizes) - sizes, windows) + shift
            doc = np.repeat(table["doc_id"].to_numpy(), windows)
            start = np.repeat(table["first"].to_numpy(), windows) + shift
            order = np.lexsort((start, doc))
            age = np.empty(len(order), np.int64)
            new = (np.diff(doc[order], prepend=-1) != 0) | (np.diff(start[order], prepend=-1) != 0)
            age[order] = np.cumsum(new)
            hit = repeated(text, suffixes, age, WIDTH)
            none = np.zeros(int(hit.sum()), np.uint64)
            return _spans({"mark": none, "content": none, "doc": doc[hit], "start": start[hit], "windows": none.astype(np.int64) + 1}, False)

        # A mark's rows come one after another; whole marks are sorted together.
        held, size, last = [], 0, None
        for batch in batches:
            marks = batch.column("mark").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a == b:
                    continue
                if size >= SORT_BYTES and marks[a] != last:
                    yield rows(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size += (b - a) * (WIDTH + RUN_WINDOWS // 2)
                last = marks[a]
        if held:
            yield rows(pa.Table.from_batches(held))

    crowded = open_spans.groupBy("mark").count().filter(F.col("count") > CROWDED_RUNS).select("mark", F.lit(True).alias("crowded"))
    asked = open_spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "mark")).alias("spans"))
    runs = staged(texts.join(asked, "doc_id").select("doc_id", "text", "spans")
                  .mapInArrow(cut, "mark long, doc_id long, first int, data binary")
                  .join(staged(crowded, "crowded-marks"), "mark", "left"), "open-runs")
    by_suffix = (runs.filter("crowded is null").drop("crowded")
                 .repartition("mark").sortWithinPartitions("mark").mapInArrow(sort, SPANS))
    return by_suffix.union(_compared_windows(runs.filter("crowded")))


def _compared_windows(runs: DataFrame) -> DataFrame:
    """The windows of ``runs`` that start earlier too, by the oldest place of every distinct one."""
    digests = F.transform(F.sequence(F.lit(1), F.octet_length("data") - WIDTH + 1),
                          lambda i: F.md5(F.substring(F.col("data"), i, F.lit(WIDTH))))
    windows = (runs.select("doc_id", "first", F.posexplode(digests).alias("step", "window"))
               .select("window", F.struct("doc_id", (F.col("first") + F.col("step")).alias("first")).alias("place")))
    oldest = windows.groupBy("window").agg(F.min("place").alias("oldest"))
    return windows.join(oldest, "window").filter("place > oldest").select(
        "place.doc_id", "place.first", (F.col("place.first") + WIDTH).alias("last"), F.lit(None).cast("long").alias("mark"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Adds to each document what is left of it: kept (binary), n_bytes, n_removed and n_spans.

    Texts count as UTF-8, null as empty; strings never reach across documents
    and are judged on the input, not on what is left. Repeated rows of one
    doc_id count as one document and keep the same bytes. Rows without a doc_id
    have no place in the order: they stay whole, and no other text counts as
    their repeat. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    removed = "removed"
    while removed in docs.columns:
        removed += "_"
    spans = staged(_thin_out(texts), "repeat-spans")
    sorted_out = staged(_sorted_suffixes(texts, spans.filter("mark is not null")), "sorted-spans")
    known = (spans.filter("mark is null").union(sorted_out).groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias(removed)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 8 * SLICE_BYTES):
                kept, total, gone, runs = [], [], [], []
                for text, spans in zip(piece.column("text").to_pylist(), piece.column(removed).to_pylist(), strict=True):
                    raw, parts, end, n = (text or "").encode(), [], 0, 0
                    for i, s in enumerate(spans or ()):
                        if s["first"] > end or i == 0:
                            parts.append(raw[end:s["first"]])
                            n += 1
                        end = max(end, s["last"])
                    kept.append(b"".join([*parts, raw[end:]]))
                    total.append(len(raw))
                    gone.append(len(raw) - len(kept[-1]))
                    runs.append(n)
                names = [n for n in piece.schema.names if n != removed]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(n) for n in names), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (total, gone, runs))],
                    [*names, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (docs.join(known, "doc_id", "left").select(*(F.col(f"`{c}`") for c in docs.columns), removed)
            .mapInArrow(keep, f"{schema}, kept binary, n_bytes long, n_removed long, n_spans long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return remove_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
