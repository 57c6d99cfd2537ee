"""Forecasting a location's mean PM2.5 of the next day from its last seven days.

The model is linear in the days' means and fitted on the windows of all
locations. Inputs are limited to the range of nearly all training values, so a
broken sensor's extreme day can't carry the forecast away.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.functions.numeric import finite
from haze.functions.times import utc_date
from haze.operators.linear import fit_least_squares, linear_prediction
from haze.operators.trends import LOCATION

DAYS = 7
INPUTS = ("pm25_mean", "co_mean", "temperature_mean", "humidity_mean")
TRAINING_SHARE = 0.8
TAIL = 0.001  # this share of the training values lies beyond each limit
MODEL_SCHEMA = "coef array<double>, low array<double>, high array<double>"


@dataclass(frozen=True)
class NextDayModel:
    coef: list[float]
    low: list[float]
    high: list[float]


def daily_windows(days: DataFrame) -> DataFrame:
    """Windows ``x`` of DAYS successive days with all inputs, from a daily rollup.

    Days that miss an input are passed over. Where the calendar day after a
    window has all inputs, its mean PM2.5 is ``y``, and ``split`` is 'train' or,
    for a location's last such windows, 'test'. A location's newest window has
    null in both. Other windows are left out.
    """
    complete = days.select(*LOCATION, utc_date(F.col("window_start")).alias("last_date"),
                           *[F.col(c) for c in INPUTS])
    for name in INPUTS:
        complete = complete.filter(F.col(name).isNotNull())
    place = Window.partitionBy(*LOCATION)
    by_date = place.orderBy("last_date")
    next_day = F.date_add("last_date", 1)
    windows = complete.withColumns({
        "x": F.collect_list(F.array(*INPUTS)).over(by_date.rowsBetween(1 - DAYS, 0)),
        "forecast_date": next_day,
        "newest": F.lead("last_date").over(by_date).isNull(),
        "y": F.when(F.lead("last_date").over(by_date) == next_day, F.lead("pm25_mean").over(by_date)),
    }).filter((F.size("x") == DAYS) & (F.col("newest") | F.col("y").isNotNull()))
    # The newest window comes last, so it doesn't shift the numbers of the others.
    number = F.row_number().over(by_date)
    training = F.floor(F.count("y").over(place) * F.lit(TRAINING_SHARE))
    split = F.when(F.col("y").isNotNull(), F.when(number <= training, "train").otherwise("test"))
    return windows.select(*LOCATION, "last_date", "forecast_date", "x", "y", split.alias("split"))


def _limited(model: NextDayModel) -> Column:
    def limit(value: Column, i: int) -> Column:
        return F.greatest(F.least(value, F.lit(model.high[i])), F.lit(model.low[i]))
    return F.transform("x", lambda day: F.array(*[limit(F.get(day, F.lit(i)), i) for i in range(len(INPUTS))]))


def fit(windows: DataFrame) -> NextDayModel | None:
    """The model of the 'train' windows; None if there are none."""
    train = windows.filter((F.col("split") == "train") & finite(F.col("y")))
    if train.isEmpty():
        return None
    day = train.select(F.explode("x").alias("day"))
    values = [F.get("day", F.lit(i)) for i in range(len(INPUTS))]
    limits = day.agg(*[F.percentile_approx(F.when(finite(v), v), [TAIL, 1 - TAIL]) for v in values]).first()
    low, high = ([q[side] if q else 0.0 for q in limits] for side in (0, 1))
    model = NextDayModel([], low, high)
    return NextDayModel(fit_least_squares(train.withColumn("x", _limited(model))).tolist(), low, high)


def save(spark: SparkSession, model: NextDayModel, path: str) -> None:
    spark.createDataFrame([asdict(model)], MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> NextDayModel:
    return NextDayModel(**spark.read.schema(MODEL_SCHEMA).parquet(path).first().asDict())


def forecast(windows: DataFrame, model: NextDayModel) -> DataFrame:
    """Forecasts for the day after each window, beside what was measured where that is known."""
    scored = windows.withColumn("x", _limited(model))
    return scored.select(*LOCATION, "last_date", "forecast_date",
                         linear_prediction("x", model.coef).alias("pm25_forecast"), F.col("y").alias("pm25_actual"))
