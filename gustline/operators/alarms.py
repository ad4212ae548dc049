"""Outlier alarms: readings far from their group's sliding mean.

Each reading is tested against the mean of the window that ends with its own
slide, a mean that includes the reading itself and every reading of its
group in the last ``n`` slides.

The mean is a range-frame window over the readings themselves, so each
reading gets its mean without a join and the input is read and shuffled
once.  Rows are partitioned by (group, time block), never by group alone, so
a hot key is spread over as many tasks as it has blocks; the readings of the
last n-1 slides of a block are copied into the next block as halo rows that
only feed the frames there.  Each reading enters at most n frames, so the
work stays linear however the readings are spread over keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.timeslots import (HOUR_US, floor_div, observation_time, slot_end,
                                          slot_of, utc_day)
from gustline.operators.windows import (MEAN_SUMS, mean_from_aggregates, mean_parts,
                                        message_group, window_slots)
from gustline.schemas import ALARM_COLUMNS, ALARM_TOPIC

# Alarm text on the alarm topic and the console echo; numbers print as the
# JVM prints doubles (12.5, 20.0, -9999.0, 1.0E7).
TOPIC_TEMPLATE = "ALARM!! for key(%s): temperature moving avg is %s, temperature is %s"
CONSOLE_TEMPLATE = "********ALARM!! key(%s): temperature moving avg is %s, temperature is %s"


def alarm_text(template: str, key: Column, mean: Column, value: Column) -> Column:
    return F.format_string(template, key, mean, value)


def is_outlier(value: Column, mean: Column, threshold: float = 0.3,
               band: str = "literal") -> Column:
    """Strict outlier test in double arithmetic; NaN on either side never
    alarms (Spark orders NaN above every number, the JVM compares it false).

    ``literal``: value > m*(1+t) or value < m*(1-t), so with a negative mean
    the bounds cross and every reading alarms.  ``magnitude``:
    |value - m| > t*|m|.
    """
    finite = ~F.isnan(value) & ~F.isnan(mean)
    if band == "literal":
        test = (value > mean * (1.0 + threshold)) | (value < mean * (1.0 - threshold))
    elif band == "magnitude":
        test = F.abs(value - mean) > F.lit(threshold) * F.abs(mean)
    else:
        raise ValueError(f"unknown band {band!r}")
    return finite & test


def readings_with_means(readings: DataFrame, group: Column, time: Column,
                        slide_us: int, n: int) -> DataFrame:
    """Every reading with ``_g``, ``_slot`` and its window's ``_mean``."""
    # A block is one sorted task's share of a key: eight windows long, so that
    # a busy key spreads widely while halo rows stay under an eighth.
    blocks = 8 * n
    tagged = (readings.withColumn("_g", group).withColumn("_slot", slot_of(time, slide_us))
              .where(F.col("_slot").isNotNull()))
    block = floor_div(F.col("_slot"), blocks)
    in_halo = F.pmod(F.col("_slot"), F.lit(blocks)) >= blocks - (n - 1)
    homes = F.array(F.struct(block.alias("block"), F.lit(False).alias("halo")),
                    F.when(in_halo, F.struct((block + 1).alias("block"), F.lit(True).alias("halo"))))
    placed = tagged.withColumn("_home", F.explode(homes)).where(F.col("_home").isNotNull())
    frame = (Window.partitionBy("_g", "_home.block").orderBy("_slot")
             .rangeBetween(-(n - 1), 0))
    framed = placed.select("*", *[agg.over(frame).alias(name)
                                  for name, agg in mean_parts(F.col("temperature")).items()])
    return (framed.where(~F.col("_home.halo"))
            .withColumn("_mean", mean_from_aggregates())
            .drop("_home", *MEAN_SUMS))


def _alarm_rows(joined: DataFrame, slide_us: int, threshold: float, band: str) -> DataFrame:
    flagged = joined.where(is_outlier(F.col("temperature"), F.col("_mean"), threshold, band))
    return flagged.select(
        "topic", "partition", "offset",
        F.col("_g").alias("key"),
        slot_end(F.col("_slot"), slide_us).alias("event_time"),
        F.col("_mean").alias("moving_avg"),
        "temperature",
        alarm_text(TOPIC_TEMPLATE, F.col("_g"), F.col("_mean"), F.col("temperature")).alias("message"),
    ).select(*ALARM_COLUMNS)


def outlier_alarms(readings: DataFrame, window: str = "6 seconds", slide: str = "2 seconds",
                   threshold: float = 0.3, band: str = "literal") -> DataFrame:
    """Arrival-time alarms per message key (station id where the key is null)."""
    slide_us, n = window_slots(window, slide)
    joined = readings_with_means(readings, message_group(), F.col("timestamp"), slide_us, n)
    return _alarm_rows(joined, slide_us, threshold, band)


def hourly_outlier_alarms(readings: DataFrame, window_hours: int = 24, threshold: float = 0.3,
                          band: str = "literal") -> DataFrame:
    """Observation-time alarms per station against its mean over the last day."""
    obs = observation_time(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    valid = readings.withColumn("_obs", obs).where(F.col("_obs").isNotNull())
    joined = readings_with_means(valid, F.col("wsid"), F.col("_obs"), HOUR_US, window_hours)
    return _alarm_rows(joined, HOUR_US, threshold, band)


def alarm_counts(readings: DataFrame, window: str = "6 seconds", slide: str = "2 seconds",
                 threshold: float = 0.3, band: str = "literal") -> DataFrame:
    """Valid readings, alarms and alarm rate per group and UTC day.

    Counts come from the same reading-to-mean join as the alarms, so days
    with readings and no alarm appear with zero.
    """
    slide_us, n = window_slots(window, slide)
    joined = readings_with_means(readings, message_group(), F.col("timestamp"), slide_us, n)
    flag = is_outlier(F.col("temperature"), F.col("_mean"), threshold, band)
    counts = (joined.groupBy(F.col("_g").alias("key"), utc_day(F.col("timestamp")).alias("day"))
              .agg(F.count(F.lit(1)).alias("readings"), F.count(F.when(flag, 1)).alias("alarms")))
    return counts.withColumn("alarm_rate", F.col("alarms") / F.col("readings"))


def norm_alarms(readings: DataFrame, norms: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Readings more than ``deviations`` standard deviations off their
    station's mean of that month, as ``norms`` has it; readings without a
    norm are left out and NaN never alarms."""
    norms = norms.select("wsid", "year", "month", "mean", "stdev").dropna(subset=["mean", "stdev"])
    value, low = F.col("temperature"), F.col("mean") - deviations * F.col("stdev")
    above = ~F.isnan(value) & (value > F.col("mean") + deviations * F.col("stdev"))
    return (readings.join(norms, ["wsid", "year", "month"])
            .where(above | (~F.isnan(low) & (value < low)))
            .select("topic", "partition", "offset", "wsid", "year", "month", "temperature",
                    "mean", "stdev"))


def alarm_messages(alarms: DataFrame, field_name: str = "temperature") -> DataFrame:
    """Alarm rows as keyless messages for the alarm topic, with the console
    echo in its own wording."""
    console = CONSOLE_TEMPLATE.replace("temperature", field_name)
    return alarms.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.lit(None).cast("string").alias("key"),
        F.col("message").alias("value"),
        F.lit(ALARM_TOPIC).alias("topic"),
        alarm_text(console, F.col("key"), F.col("moving_avg"), F.col("temperature")).alias("console"),
    )
