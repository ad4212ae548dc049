"""Audit jobs over the topic messages and the feed folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import audit, ingest, runs, upsert
from gustline.plans.duckdb_sql import PARSED_MESSAGES, UPSERTED_READINGS, annotated_sql
from gustline.sources import tables


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.parse_readings(tables.weather_messages(spark, base_dir))


def duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines delivered more than once under the same key on the same topic."""
    return audit.duplicate_messages(tables.weather_messages(spark, base_dir))


def overwritten_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-hour keys that arrived more than once, first and final values."""
    return audit.overwritten_readings(_readings(spark, base_dir))


def date_spelling_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-hours stored under more than one date spelling."""
    return audit.date_spelling_conflicts(_readings(spark, base_dir))


def key_wsid_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message keys that differ from the station id in the line."""
    return audit.key_wsid_mismatch(_readings(spark, base_dir))


def station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness of the current readings per station and month."""
    return audit.station_coverage(upsert.raw_upsert(_readings(spark, base_dir)))


def out_of_order_readings(spark: SparkSession, base_dir: str, chunk_seconds: int = 60) -> DataFrame:
    """How often and how late readings arrive behind later observations."""
    return audit.out_of_order_readings(_readings(spark, base_dir), chunk_seconds)


def partition_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load and key spread per topic partition."""
    return audit.partition_load(tables.weather_messages(spark, base_dir))


def feed_rate(spark: SparkSession, base_dir: str, unit_seconds: int = 1) -> DataFrame:
    """Messages per topic per second of producer time."""
    return audit.feed_rate(tables.weather_messages(spark, base_dir), unit_seconds)


def feed_file_summary(spark: SparkSession, base_dir: str, folder: str = "samples") -> DataFrame:
    """Per input file: sent or not, lines, valid lines, headers, stations."""
    annotated = ingest.annotate_lines(tables.feed_lines(spark, base_dir), "line")
    return audit.feed_file_summary(annotated, folder)


def station_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each station was silent between two hours with stored readings."""
    return runs.station_outages(tables.reading_log(spark, base_dir))


# DuckDB statements of the same results.

REPEATED_LINES_SQL = """
SELECT topic, key, value, count(*) AS copies, min("timestamp") AS first_time,
       max("timestamp") AS last_time, count(DISTINCT "partition") AS partitions
FROM weather_messages GROUP BY topic, key, value HAVING count(*) >= 2"""

REWRITTEN_KEYS_SQL = f"""WITH {PARSED_MESSAGES}
SELECT wsid, date, year, month, day, hour, count(*) AS versions,
       count(DISTINCT temperature) AS distinct_temperatures,
       arg_min(temperature, ("timestamp", topic, "partition", "offset")) AS first_temperature,
       arg_max(temperature, ("timestamp", topic, "partition", "offset")) AS last_temperature,
       arg_max(topic, ("timestamp", topic, "partition", "offset")) AS last_topic
FROM parsed GROUP BY wsid, date, year, month, day, hour HAVING count(*) >= 2"""

DATE_SPELLINGS_PER_HOUR_SQL = f"""WITH {PARSED_MESSAGES}
SELECT wsid, year, month, day, hour, list_sort(list(DISTINCT date)) AS spellings,
       count(*) AS messages
FROM parsed GROUP BY wsid, year, month, day, hour HAVING count(DISTINCT date) >= 2"""

KEY_STATION_MISMATCH_SQL = f"""WITH {PARSED_MESSAGES}
SELECT key, wsid, count(*) AS messages, min("timestamp") AS first_time
FROM parsed WHERE key IS NOT NULL AND key <> wsid GROUP BY key, wsid"""

_VALID_HOUR = """(month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 AND day >= 1
  AND day <= day(last_day(make_date(year, month, 1))))"""

SILENT_HOURS_SQL = f"""WITH
reported AS (SELECT DISTINCT wsid, epoch_us(make_timestamp(year, month, day, hour, 0, 0)) // 3600000000 AS h
             FROM reading_log WHERE {_VALID_HOUR}),
pairs AS (SELECT *, lead(h) OVER (PARTITION BY wsid ORDER BY h) AS following FROM reported)
SELECT wsid, make_timestamp((h + 1) * 3600000000) AS first_missing,
       make_timestamp((following - 1) * 3600000000) AS last_missing, following - h - 1 AS missing_hours
FROM pairs WHERE following > h + 1"""

HOURS_COVERED_PER_MONTH_SQL = f"""WITH {PARSED_MESSAGES}, {UPSERTED_READINGS}
SELECT wsid, year, month, count(DISTINCT (day, hour)) AS hours_reported,
       CAST(day(last_day(make_date(year, month, 1))) * 24 AS INTEGER) AS hours_in_month,
       count(DISTINCT (day, hour)) / (day(last_day(make_date(year, month, 1))) * 24) AS coverage,
       count(DISTINCT (day, hour)) FILTER (WHERE temperature = -9999) AS missing_temperature
FROM upserted WHERE {_VALID_HOUR} GROUP BY wsid, year, month"""

LATE_ARRIVALS_PER_STATION_SQL = f"""WITH {PARSED_MESSAGES},
r AS (SELECT wsid, epoch_us(make_timestamp(year, month, day, hour, 0, 0)) // 3600000000 AS h,
             "timestamp", topic, "partition", "offset" FROM parsed WHERE {_VALID_HOUR}),
p AS (SELECT *, max(h) OVER (PARTITION BY wsid ORDER BY "timestamp", topic, "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT wsid, count(*) AS readings, count(*) FILTER (WHERE prior > h) AS out_of_order,
       coalesce(max(prior - h) FILTER (WHERE prior > h), 0) AS max_lag_hours
FROM p GROUP BY wsid"""

PARTITION_LOAD_SQL = """
SELECT topic, "partition", count(*) AS messages, count(DISTINCT key) AS keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) / sum(count(*)) OVER () AS share,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_time, max("timestamp") AS max_time
FROM weather_messages GROUP BY topic, "partition\""""

MESSAGES_PER_SECOND_SQL = """
SELECT topic, make_timestamp(epoch_us("timestamp") // 1000000 * 1000000) AS second,
       count(*) AS messages, count(DISTINCT key) AS keys
FROM weather_messages GROUP BY ALL"""

FEED_FILES_SQL = f"""
SELECT folder, file_name, folder = 'samples' AND NOT starts_with(file_name, '.') AS sent,
       count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE split_part(line, ',', 1) = 'wsid') AS header_lines,
       count(DISTINCT wsid) FILTER (WHERE reason IS NULL) AS stations,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS first_line_bom
FROM ({annotated_sql('feed_lines', 'line')}) GROUP BY folder, file_name"""

