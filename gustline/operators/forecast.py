"""Day-ahead temperature forecasts per station.

A forecast starts from the temperature 24 hours earlier and corrects it by a
linear model of how far that hour and that day were from the station's last
week.  The correction shrinks to nothing where there is little to learn from.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.timeslots import HOUR_US, observation_time, slot_of

ABSOLUTE_ZERO = -273.15
FEATURES = ["hour_off_week", "day_off_week"]


def hourly_temperatures(log: DataFrame) -> DataFrame:
    """``(wsid, obs_time, temperature)``: the latest possible temperature
    written for each station and hour; on a tie the greatest."""
    value = F.col("temperature")
    possible = (value >= ABSOLUTE_ZERO) & ~F.isnan(value) & (value < float("inf"))
    hours = log.where(possible).select(
        "wsid", observation_time(*[F.col(c) for c in ("year", "month", "day", "hour")]).alias("obs_time"),
        F.struct("written_at", "temperature").alias("write"))
    return (hours.where("obs_time is not null").groupBy("wsid", "obs_time")
            .agg(F.max("write").alias("write"))
            .select("wsid", "obs_time", F.col("write.temperature").alias("temperature")))


def with_past(hours: DataFrame) -> DataFrame:
    """Hours that have a temperature 24 hours before, as ``day_before``, with
    the model's features.  All look at hours up to that one only.

    A station has one row per hour, so its series stays small however often
    its readings were written."""
    at = hours.withColumn("_hour", slot_of(F.col("obs_time"), HOUR_US))
    series = Window.partitionBy("wsid").orderBy("_hour")
    same_hour = Window.partitionBy("wsid", F.pmod("_hour", F.lit(24))).orderBy("_hour")
    day_before = F.max("temperature").over(series.rangeBetween(-24, -24))
    past = at.select(
        "wsid", "obs_time", "temperature", day_before.alias("day_before"),
        F.avg("temperature").over(same_hour.rangeBetween(-7 * 24, -24)).alias("_hour_mean"),
        F.avg("temperature").over(series.rangeBetween(-47, -24)).alias("_day_mean"),
        F.avg("temperature").over(series.rangeBetween(-8 * 24 + 1, -24)).alias("_week_mean"))
    return past.where("day_before is not null").select(
        "wsid", "obs_time", "temperature", "day_before",
        (F.col("_hour_mean") - F.col("day_before")).alias("hour_off_week"),
        (F.col("_day_mean") - F.col("_week_mean")).alias("day_off_week"))


def _assembled(past: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past)


def fit_correction(past: DataFrame) -> LinearRegressionModel | None:
    """The model of the change over a day; none without any hour to learn from."""
    if past.isEmpty():
        return None
    known = _assembled(past).withColumn("change", F.col("temperature") - F.col("day_before"))
    return LinearRegression(labelCol="change", regParam=0.01, fitIntercept=False,
                            predictionCol="correction").fit(known)


def forecast(past: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """``past`` with its ``forecast``: ``day_before`` itself without a model."""
    kept = ["wsid", "obs_time", "temperature", "day_before"]
    if model is None:
        return past.select(*kept, F.col("day_before").alias("forecast"))
    return model.transform(_assembled(past)).select(
        *kept, (F.col("day_before") + F.col("correction")).alias("forecast"))
