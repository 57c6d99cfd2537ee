"""Reading document tables, staging intermediate tables and slicing Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from haze.session import scratch_path
from haze.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps read the stored rows, so an expensive step runs once and a
    lost executor costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes`` bytes.

    A longer single value comes alone, whole.
    """
    if not batch.num_rows:
        return
    values = batch.column(column)
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, int(offsets[begin]) + max_bytes, "right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def utf8_parts(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The UTF-8 bytes of a string array, joined, and the n + 1 offsets; null counts as empty."""
    if values.null_count:
        values = values.fill_null("")
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    if data is None or not len(values):
        return memoryview(b""), np.zeros(len(values) + 1, np.int64)
    return memoryview(data)[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])
