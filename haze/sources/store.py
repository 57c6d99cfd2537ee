"""Stored datasets on the shared file system: versioned runs without deletion.

A dataset that is rewritten over time (a trained model, a training set)
lives in a folder of runs, ``<root>/run-<millis>-<id>``; readers take the
newest complete run. Nothing is ever overwritten or removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows stored at ``path``; none if nothing was ever written there."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def files_key(table: DataFrame) -> str:
    """Names the state of a stored table: it changes when files are added, removed or rewritten."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    n, digest = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{n}-{(digest or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def new_run(root: str) -> str:
    return f"{root.rstrip('/')}/run-{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, run: str) -> None:
    fs, p = _fs(spark, f"{run}/_COMPLETE")
    fs.create(p, True).close()


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest run under ``root`` that was marked complete, if any."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    runs = sorted(str(s.getPath().toString()) for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith("run-"))
    for run in reversed(runs):
        if exists(spark, f"{run}/_COMPLETE"):
            return run
    return None
