"""Audits of the message feed: copies, rewrites, spellings, order and load.

Every audit is a grouping with partial aggregation.  The one order-dependent
audit, out-of-order arrival, is a running maximum, which is associative: it
is computed per (station, time chunk) and the chunk maxima are combined in a
second, much smaller pass, so a station with a third of all readings is
still split across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.timeslots import (HOUR_US, floor_div, observation_time,
                                          parse_duration_us, slot_of, truncate_to)
from gustline.functions.wire import field_at, split_fields
from gustline.schemas import ARRIVAL_ORDER, READING_KEY

# U+FEFF, which some editors write at the start of a text file.
BYTE_ORDER_MARK = "\ufeff"


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Lines sent more than once under the same key on the same topic."""
    return (messages.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_distinct("partition").alias("partitions"))
        .where(F.col("copies") >= 2))


def overwritten_readings(readings: DataFrame) -> DataFrame:
    """Station-hour keys that arrived more than once: versions, distinct
    temperatures, first and final temperature, topic of the final one."""
    order = F.struct(*ARRIVAL_ORDER)
    return (readings.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("temperature").alias("distinct_temperatures"),
        F.min_by("temperature", order).alias("first_temperature"),
        F.max_by("temperature", order).alias("last_temperature"),
        F.max_by("topic", order).alias("last_topic"))
        .where(F.col("versions") >= 2))


def date_spelling_conflicts(readings: DataFrame) -> DataFrame:
    """Station-hours stored under more than one spelling of the date."""
    hour_key = ["wsid", "year", "month", "day", "hour"]
    spellings = readings.groupBy(*hour_key, "date").agg(F.count(F.lit(1)).alias("n"))
    return (spellings.groupBy(*hour_key).agg(
        F.array_sort(F.collect_list("date")).alias("spellings"),
        F.sum("n").alias("messages"))
        .where(F.size("spellings") >= 2))


def key_wsid_mismatch(readings: DataFrame) -> DataFrame:
    """(key, wsid) pairs where the message key is not the line's station id."""
    return (readings.where(F.col("key").isNotNull() & (F.col("key") != F.col("wsid")))
            .groupBy("key", "wsid").agg(F.count(F.lit(1)).alias("messages"),
                                        F.min("timestamp").alias("first_time")))


def station_coverage(current: DataFrame) -> DataFrame:
    """Hours with a current reading per station and month, against the
    month's length, and hours whose temperature carries the missing code."""
    obs = observation_time(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    hours = (current.where(obs.isNotNull())
             .groupBy("wsid", "year", "month", "day", "hour")
             .agg(F.max((F.col("temperature") == -9999).cast("int")).alias("missing")))
    per_month = hours.groupBy("wsid", "year", "month").agg(
        F.count(F.lit(1)).alias("hours_reported"),
        F.count(F.when(F.col("missing") == 1, 1)).alias("missing_temperature"))
    month_hours = (F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))) * 24).cast("int")
    return per_month.select(
        "wsid", "year", "month", "hours_reported",
        month_hours.alias("hours_in_month"),
        (F.col("hours_reported") / month_hours).alias("coverage"),
        "missing_temperature")


def out_of_order_readings(readings: DataFrame, chunk: str | int = 60) -> DataFrame:
    """Per station: readings, how many arrived after a reading with a later
    observation time, and the largest such lag in hours.

    The running maximum of earlier observation times is split in two: within
    each (station, arrival chunk) a window over the chunk's rows, across
    chunks a window over one maximum per chunk.  ``chunk`` is the chunk
    width in seconds of arrival time.
    """
    chunk_us = parse_duration_us(chunk)
    obs = observation_time(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    rows = (readings.withColumn("_obs", obs).where(F.col("_obs").isNotNull())
            .select("wsid", *ARRIVAL_ORDER,
                    floor_div(F.unix_micros("_obs"), HOUR_US).alias("obs_hour"),
                    slot_of(F.col("timestamp"), chunk_us).alias("chunk")))
    in_chunk = (Window.partitionBy("wsid", "chunk").orderBy(*ARRIVAL_ORDER)
                .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("prior_in_chunk", F.max("obs_hour").over(in_chunk))
    chunks = rows.groupBy("wsid", "chunk").agg(F.max("obs_hour").alias("chunk_max"))
    before = Window.partitionBy("wsid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("wsid", "chunk", F.max("chunk_max").over(before).alias("prior_chunks"))
    joined = rows.join(chunks, ["wsid", "chunk"], "inner")
    prior = F.greatest("prior_in_chunk", "prior_chunks")
    late = prior > F.col("obs_hour")
    return joined.groupBy("wsid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(late, 1)).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, prior - F.col("obs_hour"))), F.lit(0)).cast("long")
        .alias("max_lag_hours"))


def partition_load(messages: DataFrame) -> DataFrame:
    """Messages, keys, null keys, share and offset and time range per topic
    partition."""
    per = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("key").alias("keys"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_time"), F.max("timestamp").alias("max_time"))
    # One row per topic partition: the total over them is a small window.
    total = F.sum("messages").over(Window.partitionBy())
    return per.select("topic", "partition", "messages", "keys", "null_keys",
                      (F.col("messages") / total).alias("share"),
                      "min_offset", "max_offset", "min_time", "max_time")


def feed_rate(messages: DataFrame, unit: str | int = 1) -> DataFrame:
    """Messages and distinct keys per topic per unit of producer time."""
    unit_us = parse_duration_us(unit)
    return (messages.groupBy("topic", truncate_to(F.col("timestamp"), unit_us).alias("second"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("keys")))


def feed_file_summary(annotated_lines: DataFrame, folder: str = "samples") -> DataFrame:
    """Per input file: sent or not, lines, valid lines, header lines,
    stations among valid lines and whether line 1 starts with a byte order
    mark.  ``annotated_lines`` is feed_lines annotated by the wire parser."""
    first_field = field_at(split_fields(F.col("line"), 2), 0)
    valid = F.col("reason").isNull()
    return (annotated_lines.groupBy("folder", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.count(F.when(first_field == "wsid", 1)).alias("header_lines"),
        F.count_distinct(F.when(valid, F.col("wsid"))).alias("stations"),
        F.max((F.col("line_no") == 1) & F.col("line").startswith(BYTE_ORDER_MARK)).alias("first_line_bom"))
        .select("folder", "file_name",
                ((F.col("folder") == folder) & ~F.col("file_name").startswith(".")).alias("sent"),
                "lines", "valid_lines", "header_lines", "stations", "first_line_bom"))
