"""Day-ahead temperature forecasts from the stored readings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import forecast
from gustline.plans.sinks import read_table, write_table
from gustline.session import fresh_dir
from gustline.sources import tables

log = logging.getLogger("gustline")


def mean_errors(forecasts: DataFrame) -> tuple[float | None, float | None]:
    """The mean absolute error of the forecasts, and of repeating the day
    before; null without rows."""
    return tuple(forecasts.agg(*[F.avg(F.abs(F.col(c) - F.col("temperature")))
                                 for c in ("forecast", "day_before")]).first())


def temperature_forecast(spark: SparkSession, base_dir: str, cutoff: str = "2025-07-01",
                         model_path: str | None = None) -> DataFrame:
    """Forecasts for every station and hour from ``cutoff`` on, by a model that
    learns from the hours before it and is saved at ``model_path``.  Logs how
    far the forecasts were off, beside repeating the day before."""
    past = forecast.with_past(forecast.hourly_temperatures(tables.reading_log(spark, base_dir)))
    path = fresh_dir(spark, "hours-with-past")
    write_table(past, path)
    past = read_table(spark, path, schema=past.schema)
    start = F.lit(cutoff + " 00:00:00 UTC").cast("timestamp")
    model = forecast.fit_correction(past.where(F.col("obs_time") < start))
    if model is not None:
        model.write().overwrite().save(model_path or fresh_dir(spark, "forecast-model"))
    found = forecast.forecast(past.where(F.col("obs_time") >= start), model)
    log.info("mean error in degrees: forecast %s, day before %s", *mean_errors(found))
    return found
