"""Runs in time: hours a station was silent, and alarms that belong together.

Both reduce their rows to one per group and time slot before ordering them,
so the work of a busy group is bounded by the time it spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.timeslots import (DAY_US, HOUR_US, observation_time, parse_duration_us,
                                          slot_end, slot_of)


def station_outages(readings: DataFrame) -> DataFrame:
    """Every unbroken run of hours without a reading between two hours that
    have one, per station.  An hour counts as reported whatever its values
    are; rows without a valid date-time are left out."""
    observed = observation_time(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    reported = (readings.select("wsid", slot_of(observed, HOUR_US).alias("reported"))
                .where(F.col("reported").isNotNull()).distinct())
    following = F.lead("reported").over(Window.partitionBy("wsid").orderBy("reported"))
    gaps = (reported.withColumn("following", following)
            .withColumn("missing_hours", F.col("following") - F.col("reported") - 1)
            .where("missing_hours > 0"))
    return gaps.select("wsid", slot_end(F.col("reported"), HOUR_US).alias("first_missing"),
                       slot_end(F.col("following") - 2, HOUR_US).alias("last_missing"),
                       "missing_hours")


def alarm_episodes(alarms: DataFrame, gap: str = "6 seconds") -> DataFrame:
    """Alarms of one key that follow each other by at most ``gap``, as one
    episode with its start, end, number of alarms and extreme temperatures.

    Episodes are built within a key's days first and then joined across them,
    so a key with very many alarms is spread over tasks."""
    gap_us = parse_duration_us(gap)
    moments = alarms.groupBy("key", F.col("event_time").alias("start_time")).agg(
        F.max("event_time").alias("end_time"), F.count("*").alias("alarms"),
        F.min("temperature").alias("lowest"), F.max("temperature").alias("highest"))
    within_days = _joined(moments.withColumn("day", slot_of(F.col("start_time"), DAY_US)),
                          ["key", "day"], gap_us)
    return _joined(within_days.drop("day"), ["key"], gap_us)


def _joined(episodes: DataFrame, by: list[str], gap_us: int) -> DataFrame:
    """Joins episodes of a group that start at most ``gap_us`` after the last end."""
    in_time = Window.partitionBy(*by).orderBy("start_time")
    pause = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(in_time))
    return (episodes.withColumn("new", (F.coalesce(pause, F.lit(0)) > gap_us).cast("int"))
            .withColumn("number", F.sum("new").over(in_time))
            .groupBy(*by, "number")
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("alarms").alias("alarms"), F.min("lowest").alias("lowest"),
                 F.max("highest").alias("highest"))
            .drop("number"))
