"""Ingest jobs over the topic messages: typed readings, quarantine, counts.

Each public function takes a session and the folder holding the tables and
returns a DataFrame.  The SQL constants restate the same results for DuckDB
over the tables registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.wire import STANDARD_LAYOUT, WIDE_LAYOUT
from gustline.operators import ingest
from gustline.plans.duckdb_sql import (MESSAGE_ID_COLS, PARSED_MESSAGES, READING_COLS,
                                          annotated_sql)
from gustline.plans.sinks import read_table, write_table
from gustline.session import fresh_dir
from gustline.sources import tables

REJECT_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason", "field"]


def parse_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every well-formed topic message as one typed reading."""
    return ingest.parse_readings(tables.weather_messages(spark, base_dir), carry=())


def parse_readings_default_precip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient parse: an empty, blank or missing six-hour precipitation is 0.0."""
    return ingest.parse_readings(tables.weather_messages(spark, base_dir),
                                 default_six_hour=True, carry=())


def parse_readings_wide_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse under the 14-field layout (sky text in 11, precipitation in 12, 13)."""
    return ingest.parse_readings(tables.weather_messages(spark, base_dir),
                                 layout=WIDE_LAYOUT, carry=())


def quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected messages to the quarantine table and read it back."""
    write_table(rejects, path, partition_by=["topic"])
    return read_table(rejects.sparkSession, path, schema=rejects.schema)


def parse_rejects(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Messages that are not valid readings, with the first reason they fail,
    written to a quarantine table."""
    rejects = ingest.parse_rejects(tables.weather_messages(spark, base_dir))
    path = quarantine_path or fresh_dir(spark, "quarantine")
    return quarantine(rejects.select(*REJECT_COLUMNS), path).select(*REJECT_COLUMNS)


def ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumed, valid and rejected messages, keys and null keys per topic.

    The run totals are also reported as the observed metrics ``ingest``,
    which listeners receive when the result is computed."""
    counts = ingest.ingest_counts(tables.weather_messages(spark, base_dir))
    return counts.observe("ingest", F.sum("messages").alias("messages"),
                          F.sum("valid").alias("valid"), F.sum("rejected").alias("rejected"))


def reject_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined messages by topic, reason and failing field."""
    return ingest.reject_reasons(ingest.parse_rejects(tables.weather_messages(spark, base_dir)))


# DuckDB statements of the same results.

VALID_READINGS_SQL = f"""WITH {PARSED_MESSAGES}
SELECT {MESSAGE_ID_COLS}, key, {READING_COLS} FROM parsed"""

VALID_READINGS_DEFAULT_PRECIP_SQL = f"""
SELECT {MESSAGE_ID_COLS}, key, {READING_COLS}
FROM ({annotated_sql('weather_messages', 'value', STANDARD_LAYOUT, default_six_hour=True)})
WHERE reason IS NULL"""

VALID_READINGS_WIDE_LAYOUT_SQL = f"""
SELECT {MESSAGE_ID_COLS}, key, {READING_COLS}
FROM ({annotated_sql('weather_messages', 'value', WIDE_LAYOUT)})
WHERE reason IS NULL"""

REJECTED_MESSAGES_SQL = f"""
SELECT {MESSAGE_ID_COLS}, key, value, reason, field
FROM ({annotated_sql('weather_messages', 'value')})
WHERE reason IS NOT NULL"""

INGEST_COUNTS_PER_TOPIC_SQL = f"""
SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT key) AS keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM ({annotated_sql('weather_messages', 'value')})
GROUP BY topic"""

REJECT_REASON_SUMMARY_SQL = f"""
SELECT topic, reason, field, count(*) AS messages, count(DISTINCT key) AS keys,
       min("timestamp") AS first_offset_time
FROM ({annotated_sql('weather_messages', 'value')})
WHERE reason IS NOT NULL
GROUP BY topic, reason, field"""


def quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined messages re-parsed after a parser change: per topic,
    reason and failing field, how many messages the lenient parse (blank or
    missing six-hour precipitation read as 0.0) turns into readings.

    Each message is annotated under both rules in one pass; the grouping is a
    partial-then-final aggregate."""
    messages = tables.weather_messages(spark, base_dir)
    strict = ingest.annotate_lines(messages.select("topic", "partition", "offset", "key", "value"))
    rejected = strict.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "reason", "field")
    lenient = ingest.annotate_lines(rejected.withColumnRenamed("reason", "_strict_reason")
                                    .withColumnRenamed("field", "_strict_field"),
                                    default_six_hour=True)
    return (lenient.groupBy(F.col("topic"), F.col("_strict_reason").alias("reason"),
                            F.col("_strict_field").alias("field"))
            .agg(F.count(F.lit(1)).alias("rejected"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("recovered")))


QUARANTINE_REPLAY_SQL = f"""
SELECT s.topic, s.reason, s.field, count(*) AS rejected,
       count(*) FILTER (WHERE l.reason IS NULL) AS recovered
FROM ({annotated_sql('weather_messages', 'value')}) s
JOIN ({annotated_sql('weather_messages', 'value', STANDARD_LAYOUT, default_six_hour=True)}) l
  ON s.topic = l.topic AND s."partition" = l."partition" AND s."offset" = l."offset"
WHERE s.reason IS NOT NULL
GROUP BY s.topic, s.reason, s.field"""
