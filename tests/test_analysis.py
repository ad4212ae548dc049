"""Sliding means and alarms against DuckDB statements and goldens."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from gustline.operators import alarms, windows

SERIES_KEY = ["wsid", "event_time"]
ALARM_KEY = ["topic", "partition", "offset"]
ALARM_VALUES = ["topic", "partition", "offset", "key", "event_time", "moving_avg", "temperature"]


NUMBER = re.compile(r"is (\S+?)(?:,|$)")


def _points(spark, spec):
    rows = []
    for key, slots in spec.items():
        for slot, values in slots.items():
            for v in values:
                rows.append((key, key, slot, float(v)))
    df = spark.createDataFrame(rows, "key string, wsid string, slot long, temperature double")
    return (df.withColumn("timestamp", F.timestamp_micros(F.col("slot") * 2_000_000))
            .withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
            .withColumn("offset", F.monotonically_increasing_id()))


# Made-up readings per key and slide.
GOLDEN = {
    "A": {0: [10, 10], 1: [10], 2: [20], 5: [12]},   # spike, then a gap
    "B": {0: [-10], 1: [-10]},                         # negative mean
    "C": {0: [1, -1, 0]},                              # zero mean
    "D": {0: [7, 13]},                                 # on the bounds
}


def test_golden_sliding_means(spark):
    series = windows.moving_average(_points(spark, GOLDEN)).collect()
    assert len(series) == 18
    a = {r.event_time.timestamp() // 2 - 1: r.temperature_moving_avg for r in series if r.wsid == "A"}
    assert a == {0: 10, 1: 10, 2: 12.5, 3: 15, 4: 20, 5: 12, 6: 12, 7: 12}


def test_golden_alarm_bands(spark):
    literal = alarms.outlier_alarms(_points(spark, GOLDEN)).collect()
    magnitude = alarms.outlier_alarms(_points(spark, GOLDEN), band="magnitude").collect()
    assert sorted((r.key, r.temperature) for r in literal) == [
        ("A", 20.0), ("B", -10.0), ("B", -10.0), ("C", -1.0), ("C", 1.0)]
    assert sorted((r.key, r.temperature) for r in magnitude) == [("A", 20.0), ("C", -1.0), ("C", 1.0)]
    spike = [r for r in literal if r.key == "A"][0]
    assert spike.message == "ALARM!! for key(A): temperature moving avg is 12.5, temperature is 20.0"


def test_nan_never_alarms(spark):
    df = _points(spark, {"N": {0: [1.0, float("nan")]}})
    assert alarms.outlier_alarms(df).count() == 0
