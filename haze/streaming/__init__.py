"""Structured Streaming jobs: ingest, publish, current alerts and trend rollups.

Each job takes a streaming DataFrame, a sink folder and a checkpoint folder,
and returns the started query; ``run_until_caught_up`` drives one to the end
of its available input (for backfills and tests).
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    if query.isActive:
        query.stop()


def start_console(stream, trigger: dict | None = None, rows: int = 20) -> StreamingQuery:
    """Print each micro-batch's new rows (append mode), for watching a stream by eye."""
    writer = stream.writeStream.outputMode("append").format("console").option("numRows", rows)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_memory(stream, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Collect a stream's rows into the in-memory table ``name`` (small streams, for checks)."""
    writer = stream.writeStream.outputMode("append").format("memory").queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
