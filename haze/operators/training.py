"""Preparing hourly station records for the PM2.5 forecaster.

The forecaster reads windows of 24 consecutive clean rows of four features,
co, temperature, humidity and PM2.5 (the target, last), min-max scaled, and
learns the next row's PM2.5. Windows are cut per station in row order.

Long stations are not sorted in one task: rows get their position in the
station from per-month counts, positions are cut into fixed-size chunks, and
each chunk also receives the 24 rows before it, so every window is built
inside one bounded chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haze.functions.draws import normal
from haze.functions.numeric import present
from haze.functions.times import utc_timestamp

# Model input order; the target, PM2.5, is last (position 3).
FEATURES = ("co", "temperature", "humidity", "pm25")
TARGET = "pm25"
SEQ_LEN = 24
# Mean and standard deviation of simulated CO for stations without a CO sensor.
CO_MEAN = 0.8
CO_SD = 0.3
# Rows per chunk when cutting windows; each chunk also holds SEQ_LEN context rows.
CHUNK_ROWS = 8192
TRAINING_COLUMNS = ("row_no", "station", "event_time", *FEATURES)


def select_features(df: DataFrame, keys=("station",), order=("event_time", "row_no")) -> DataFrame:
    """Keys, order columns and the four features in model order; the target is last.

    Fails with the names of any missing columns rather than a generic error.
    """
    wanted = [*keys, *order, *FEATURES]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"training input lacks column(s): {', '.join(missing)}")
    return df.select(*wanted)


def read_training_table(station_hours: DataFrame) -> DataFrame:
    """One row per distinct row_no, with the UTC hour as ``event_time``."""
    rows = station_hours.dropDuplicates(["row_no"])
    event_time = utc_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    return rows.select("row_no", "station", event_time.alias("event_time"), *FEATURES)


def fill_missing_co(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Simulate CO for stations that never report it, as if the column were absent.

    A station whose co is null or NaN in every row gets, on every row, an
    independent draw from Normal(0.8, 0.3) keyed by (seed, row_no), and
    ``co_filled`` true. Other stations keep co as it is.
    """
    sensors = rows.groupBy("station").agg(
        F.bool_or(present(F.col("co"))).alias("_has_co"))
    joined = rows.join(sensors, "station", "left")
    filled = ~F.col("_has_co")
    return joined.withColumns({
        "co": F.when(filled, normal(seed, F.col("row_no"), CO_MEAN, CO_SD)).otherwise(F.col("co")),
        "co_filled": filled,
    }).drop("_has_co")


def drop_incomplete_training_rows(rows: DataFrame) -> DataFrame:
    """Drop rows whose target or any feature is null or NaN."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & present(F.col(f))
    return rows.filter(cond)


def _stack_features(prefix_min: str = "min_", prefix_max: str = "max_") -> Column:
    parts = ", ".join(f"'{f}', {i}, {prefix_min}{f}, {prefix_max}{f}"
                      for i, f in enumerate(FEATURES))
    return F.expr(f"stack({len(FEATURES)}, {parts}) AS (feature, position, min, max)")


def _min_max_aggs() -> list[Column]:
    aggs = []
    for f in FEATURES:
        aggs += [F.min(f).alias(f"min_{f}"), F.max(f).alias(f"max_{f}")]
    return aggs


def fit_minmax(rows: DataFrame) -> DataFrame:
    """The scaler: min and max of each feature over all rows, one row per feature."""
    return rows.agg(*_min_max_aggs()).select(_stack_features())


def fit_minmax_per_station(rows: DataFrame) -> DataFrame:
    """A scaler per station: min and max of each feature over the station's rows."""
    return rows.groupBy("station").agg(*_min_max_aggs()).select("station", _stack_features())


def scaler_bounds(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted scaler as {feature: (min, max)}; four rows reach the driver."""
    return {r["feature"]: (r["min"], r["max"]) for r in stats.collect()}


def _range(lo: float, hi: float) -> float:
    span = hi - lo
    return span if span != 0 else 1.0


def scale_column(c: Column, lo: float, hi: float) -> Column:
    """(x - min) / (max - min), with a zero range counted as 1; not clipped."""
    return (c - F.lit(lo)) / F.lit(_range(lo, hi))


def unscale_column(c: Column, lo: float, hi: float) -> Column:
    """s * (max - min) + min."""
    return c * F.lit(hi - lo) + F.lit(lo)


def apply_minmax(rows: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Scale the four features to the unit range with a fitted scaler."""
    return rows.withColumns({f: scale_column(F.col(f), *bounds[f]) for f in FEATURES})


def inverse_minmax(rows: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Map scaled features back to measurement units."""
    return rows.withColumns({f: unscale_column(F.col(f), *bounds[f]) for f in FEATURES})


def station_positions(rows: DataFrame, order=("event_time", "row_no")) -> DataFrame:
    """Add ``idx``, a row's 0-based position in its station's order, and ``n_rows``.

    Positions come from counts per (station, month) and a running sum over a
    station's months, so no task ever sorts a whole station.
    """
    bucketed = rows.withColumn("_bucket", F.date_trunc("month", "event_time"))
    counts = bucketed.groupBy("station", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_month = Window.partitionBy("station").orderBy("_bucket")
    whole = Window.partitionBy("station")
    offsets = counts.select(
        "station", "_bucket",
        (F.sum("_n").over(by_month) - F.col("_n")).alias("_start"),
        F.sum("_n").over(whole).alias("n_rows"))
    in_month = Window.partitionBy("station", "_bucket").orderBy(*order)
    positioned = bucketed.join(offsets, ["station", "_bucket"], "left")
    return positioned.withColumn(
        "idx", F.col("_start") + F.row_number().over(in_month) - 1).drop("_bucket", "_start")


def make_sequences(scaled: DataFrame, seq_len: int = SEQ_LEN, chunk_rows: int = CHUNK_ROWS,
                   keep_positions: bool = False) -> DataFrame:
    """Windows of ``seq_len`` rows, oldest first, labelled with the next row's PM2.5.

    One window per row preceded by at least ``seq_len`` rows of its station;
    ``x`` holds the preceding rows as [co, temperature, humidity, pm25].
    """
    if chunk_rows < seq_len:
        raise ValueError("chunk_rows must be at least seq_len")
    positioned = station_positions(scaled)
    chunk = F.floor(F.col("idx") / chunk_rows)
    # A row is native to its own chunk, and context for the next chunk when it
    # is among the last seq_len rows of its chunk.
    is_tail = (F.col("idx") % chunk_rows) >= (chunk_rows - seq_len)
    targets = F.when(is_tail, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    spread = positioned.withColumn("_native", chunk).select(
        "*", F.explode(targets).alias("_chunk"))
    w = (Window.partitionBy("station", "_chunk").orderBy("idx")
         .rowsBetween(-seq_len, -1))
    features = F.array(*[F.col(f) for f in FEATURES])
    windows = (spread.withColumn("x", F.collect_list(features).over(w))
               .filter((F.col("_chunk") == F.col("_native")) & (F.col("idx") >= seq_len)))
    cols = ["station", "row_no", "event_time", "x", F.col(TARGET).alias("y")]
    if keep_positions:
        cols += [(F.col("idx") - seq_len).cast("int").alias("window_index"),
                 (F.col("n_rows") - seq_len).alias("n_windows")]
    return windows.select(*cols)


def split_label(window_index: Column, n_windows: Column) -> Column:
    """'train', 'validation' or 'test' for a station's window by position (72/8/20)."""
    m = F.floor(n_windows * F.lit(0.8))
    n_train = F.floor(m * F.lit(0.9))
    return (F.when(window_index < n_train, F.lit("train"))
            .when(window_index < m, F.lit("validation"))
            .otherwise(F.lit("test")))


def chronological_split(windows: DataFrame) -> DataFrame:
    """Label windows made with ``keep_positions=True`` by their place in the station's order."""
    return windows.withColumn("split", split_label(F.col("window_index"), F.col("n_windows")))


WINDOW_COLUMNS = ("station", "row_no", "event_time", "x", "y", "window_index", "split")


def build_training_windows(rows: DataFrame, seed: int = 42, seq_len: int = SEQ_LEN):
    """The forecaster's training set from typed station rows.

    Fills CO for stations without a sensor, drops incomplete rows, fits the
    scaler on all remaining rows, scales, cuts windows and labels the split.
    Returns (windows, scaler bounds).
    """
    clean = drop_incomplete_training_rows(fill_missing_co(rows, seed))
    bounds = scaler_bounds(fit_minmax(clean))
    scaled = apply_minmax(clean, bounds)
    windows = chronological_split(make_sequences(scaled, seq_len, keep_positions=True))
    return windows.select(*WINDOW_COLUMNS), bounds
