"""Quarantine table for topic records the ingest rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected records, partitioned by reason, for later inspection."""
    rejected.write.mode("append").partitionBy("reason").parquet(path)
