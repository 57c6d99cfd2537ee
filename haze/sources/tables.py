"""Access to the Parquet tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("messages", "responses", "station_hours", "gazetteer", "catalogs")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` (a folder of ``<name>.parquet`` tables)."""
    return spark.read.parquet(table_path(data_dir, name))
