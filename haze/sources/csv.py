"""Hourly station records kept as CSV files with a header row.

Such files name the target ``pm2.5`` and the temperature ``TEMP`` and write
missing values as ``NA``. A dot in a column name breaks column references,
so the columns are renamed at once to the names the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Header names of the CSV files, and the names the jobs use for them.
CSV_RENAMES = {"pm2.5": "pm25", "TEMP": "temperature"}


def read_history_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read headed CSV files (``NA`` is null) and rename the target and temperature columns.

    Without ``schema`` the types are inferred, which reads the files twice;
    pass a schema (DDL string or StructType, in file column order) to read them once.
    """
    reader = spark.read.option("header", True).option("nullValue", "NA")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    renames = {old: new for old, new in CSV_RENAMES.items() if old in df.columns}
    return df.withColumnsRenamed(renames) if renames else df
