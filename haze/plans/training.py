"""Jobs that prepare hourly station records (table ``station_hours``) for forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.operators import grid, training
from haze.sources.tables import read_table


def read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.read_training_table(read_table(spark, data_dir, "station_hours"))


def fill_missing_co(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return training.fill_missing_co(read_training_table(spark, data_dir), seed).select(
        "row_no", "station", "co", "co_filled")


def drop_incomplete_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.drop_incomplete_training_rows(read_training_table(spark, data_dir))


def fit_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.fit_minmax(drop_incomplete_training_rows(spark, data_dir))


def fit_minmax_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.fit_minmax_per_station(drop_incomplete_training_rows(spark, data_dir))


def _clean_and_bounds(spark: SparkSession, data_dir: str):
    clean = drop_incomplete_training_rows(spark, data_dir)
    return clean, training.scaler_bounds(training.fit_minmax(clean))


def apply_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, bounds = _clean_and_bounds(spark, data_dir)
    return training.apply_minmax(clean, bounds).select(*training.TRAINING_COLUMNS)


def inverse_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, bounds = _clean_and_bounds(spark, data_dir)
    scaled = training.apply_minmax(clean, bounds)
    return training.inverse_minmax(scaled, bounds).select(*training.TRAINING_COLUMNS)


def make_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.make_sequences(apply_minmax(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = training.make_sequences(apply_minmax(spark, data_dir), keep_positions=True)
    return training.chronological_split(windows).select(
        "station", "row_no", "window_index", "split")


def regular_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's hours without gaps, and which of them can label a window."""
    return grid.regular_hours(read_training_table(spark, data_dir))
