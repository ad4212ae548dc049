"""Feeder jobs: publish the lines of a feed folder to the raw topic.

The feeder sends every line of the files directly in its folder (names
starting with '.' are skipped, subfolders are not read), unchanged, keyed by
the station id before the first comma or by a constant key.  Ordering is
what a topic keeps: lines of one key are sent in (file, line) order (see
``feed_messages`` for how that order is laid out without funnelling a hot
key through one task).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gustline.schemas import RAW_TOPIC
from gustline.session import fresh_dir
from gustline.sources import tables
from gustline.sources.topics import Topics

log = logging.getLogger("gustline")

FEED_COLUMNS = ["key", "value", "topic", "folder", "file_name", "line_no"]


def feed_messages(lines: DataFrame, folder: str = "samples", topic: str = RAW_TOPIC,
                  key: str | None = None, writer_per_key: bool = False) -> DataFrame:
    """Messages for the lines the feeder sends, laid out in publishing order.

    Keyed by station, the lines are range-partitioned on (key, file_name,
    line_no): every task holds a sorted run and the tasks' outputs follow
    one another in key order, so a hot key is split across tasks while its
    lines stay in (file, line) order.  A broker partition, however, is one
    log written concurrently by all tasks, so for a broker
    ``writer_per_key`` puts each key in a single task instead.  Under a
    constant key only each file's order matters, so files are spread over
    tasks.
    """
    sent = lines.where((F.col("folder") == folder) & ~F.col("file_name").startswith("."))
    key_col = F.lit(key) if key is not None else F.substring_index(F.col("line"), ",", 1)
    messages = sent.select(key_col.alias("key"), F.col("line").alias("value"),
                           F.lit(topic).alias("topic"), "folder", "file_name", "line_no")
    if key is not None:
        return messages.repartition("folder", "file_name").sortWithinPartitions("file_name", "line_no")
    if writer_per_key:
        return messages.repartition("key").sortWithinPartitions("key", "file_name", "line_no")
    order = ["key", "file_name", "line_no"]
    return messages.repartitionByRange(*order).sortWithinPartitions(*order)


def publish(messages: DataFrame, target: Topics) -> int:
    """Send messages and return how many were sent (a run metric)."""
    sent = Observation("feed")
    target.write(messages.observe(sent, F.count(F.lit(1)).alias("lines")))
    count = sent.get["lines"]
    log.info("feeder sent %d lines", count)
    return count


def _run(spark: SparkSession, base_dir: str, folder: str, topic: str, key: str | None,
         topic_path: str | None) -> DataFrame:
    target = Topics(path=topic_path or fresh_dir(spark, "topics"))
    messages = feed_messages(tables.feed_lines(spark, base_dir), folder, topic, key,
                             writer_per_key=target.is_kafka)
    count = publish(messages, target)
    out = target.read(spark, [topic]).select(*FEED_COLUMNS)
    log.info("feeder reported %d lines for topic %s", count, topic)
    return out


def feed_publish(spark: SparkSession, base_dir: str, folder: str = "samples",
                 topic: str = RAW_TOPIC, topic_path: str | None = None) -> DataFrame:
    """Send every line of the feed folder to the raw topic keyed by station
    id, keeping each key's (file, line) order."""
    return _run(spark, base_dir, folder, topic, None, topic_path)


def publish_constant_key(spark: SparkSession, base_dir: str, key: str = "bulk-replay",
                         folder: str = "samples", topic: str = RAW_TOPIC,
                         topic_path: str | None = None) -> DataFrame:
    """Send every line of the feed folder under one constant key."""
    return _run(spark, base_dir, folder, topic, key, topic_path)


# DuckDB statements of the same results.

_SENT = "FROM feed_lines WHERE folder = 'samples' AND NOT starts_with(file_name, '.')"

KEYED_FEED_MESSAGES_SQL = f"""
SELECT CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 1) ELSE line END AS key,
       line AS value, '{RAW_TOPIC}' AS topic, folder, file_name, line_no {_SENT}"""

CONSTANT_KEY_FEED_MESSAGES_SQL = f"""
SELECT 'bulk-replay' AS key, line AS value, '{RAW_TOPIC}' AS topic, folder, file_name, line_no {_SENT}"""
