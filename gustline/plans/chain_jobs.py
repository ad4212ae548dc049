"""Feeder, analyzer and aggregator in turn, without a broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import stats
from gustline.plans import feed_jobs, store_jobs
from gustline.session import fresh_dir
from gustline.sources import tables
from gustline.sources.topics import Topics
from gustline.streaming import analyzer, corrections
from gustline.streaming.folder_ingest import LAST_LINE_PER_KEY_SQL


def feed_to_monthly(spark: SparkSession, base_dir: str, folder: str = "samples",
                    root: str | None = None) -> DataFrame:
    """Monthly temperature statistics of a feed folder, each application
    reading only what the one before it wrote under ``root``.

    The lines go to the raw topic; the analyzer stores readings, sliding
    means, alarms and bad lines; the aggregator upserts every month stored.
    ``readings`` counts the stored readings of the station and month."""
    root = root or fresh_dir(spark, "feed-to-monthly")
    topics = Topics(path=f"{root}/topics")
    feed_jobs.publish(feed_jobs.feed_messages(tables.feed_lines(spark, base_dir), folder), topics)

    paths = analyzer.AnalyzerPaths(f"{root}/analyzer")
    corrections.run_correcting_analyzer(analyzer.message_stream(spark, topics.path), paths)

    stored = analyzer.read_raw_table(spark, paths)
    month = ["wsid", "year", "month"]
    computed = store_jobs.merge_monthly(spark, stats.monthly_statistics(stored),
                                        f"{root}/monthly_aggregate_temperature")
    counts = stored.groupBy(*month).agg(F.count("*").alias("readings"))
    return computed.join(counts, month).select(
        *month, "readings", "high", "low", "mean", "variance", "stdev", "update_time")


# DuckDB statement of the same statistics, without the time of the run.
FOLDER_MONTHS_SQL = f"""
SELECT wsid, year, month, count(*) AS readings,
  CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE max(temperature) END AS high,
  CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS low,
  avg(temperature) AS mean, var_pop(temperature) AS variance, stddev_pop(temperature) AS stdev
FROM ({LAST_LINE_PER_KEY_SQL}) GROUP BY wsid, year, month"""
