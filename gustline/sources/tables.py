"""Readers for the pipeline's tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a base folder.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def weather_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages consumed from the raw and backfill topics."""
    return read_table(spark, base_dir, "weather_messages")


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the files in the feeder's input folders."""
    return read_table(spark, base_dir, "feed_lines")


def reading_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw readings store, one row per write."""
    return read_table(spark, base_dir, "reading_log")


def monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly statistics table left by earlier runs."""
    return read_table(spark, base_dir, "monthly_summary")
