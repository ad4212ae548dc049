"""Day-ahead forecasts: which hours count, what they know, how well they do."""

from __future__ import annotations

import datetime
import math

from pyspark.ml.regression import LinearRegressionModel

from gustline.operators import forecast
from gustline.plans import forecast_jobs
from gustline.session import fresh_dir

LOG = "wsid string, year int, month int, day int, hour int, temperature double, written_at timestamp"
START = datetime.datetime(2025, 1, 1)


def test_hourly_temperature_is_the_latest_possible_one(spark):
    # Made-up writes; -9999 stands for a missing value.
    t = [START + datetime.timedelta(hours=i) for i in range(3)]
    rows = [("A", 2025, 1, 1, 0, 5.0, t[0]), ("A", 2025, 1, 1, 0, 7.0, t[1]),
            ("A", 2025, 1, 1, 0, 6.0, t[1]), ("A", 2025, 1, 1, 0, -9999.0, t[2]),
            ("A", 2025, 1, 1, 0, math.nan, t[2]), ("A", 2025, 1, 1, 0, math.inf, t[2]),
            ("A", 2025, 1, 1, 0, None, t[2]), ("A", 2025, 2, 30, 0, 1.0, t[0])]
    found = forecast.hourly_temperatures(spark.createDataFrame(rows, LOG)).collect()
    assert [(r.wsid, r.temperature) for r in found] == [("A", 7.0)]


def test_features_look_back_a_day_and_more(spark):
    # Made-up temperatures: each hour's own number; hour 30 is missing.
    rows = [("A", START + datetime.timedelta(hours=h), float(h)) for h in range(60) if h != 30]
    past = forecast.with_past(spark.createDataFrame(
        rows, "wsid string, obs_time timestamp, temperature double"))
    found = {int(r.temperature): r for r in past.collect()}
    assert sorted(found) == [h for h in range(24, 60) if h not in (30, 54)]
    assert all(r.day_before == h - 24 for h, r in found.items())
    assert found[50].hour_off_week == (26 + 2) / 2 - 26
    day = [h for h in range(3, 27)]
    assert found[50].day_off_week == sum(day) / 24 - sum(range(27)) / 27


def test_forecasts_beat_the_day_before(spark, large_dir):
    path = fresh_dir(spark, "forecast-model-test")
    found = forecast_jobs.temperature_forecast(spark, large_dir, model_path=path)
    assert found.where("forecast is null").isEmpty()
    error, naive = forecast_jobs.mean_errors(found)
    assert error <= 0.9 * naive
    assert LinearRegressionModel.load(path).numFeatures == 2


def test_without_history_the_day_before_is_repeated(spark, small_dir):
    found = forecast_jobs.temperature_forecast(spark, small_dir, cutoff="1990-01-01")
    assert found.count() == found.where("forecast = day_before").count() > 0
