"""Table setup, reset and rebuild in the session catalog.

Creates the namespace and the three tables of the pipeline as Parquet
tables at a given location, partitioned the way the jobs write them.
Dropping happens only on an explicit reset, and only for the tables this
module creates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.timeslots import utc_day
from gustline.operators import ingest, stats, upsert, windows
from gustline.plans.analysis_jobs import SLIDING_MEAN_BY_KEY_SQL
from gustline.plans.duckdb_sql import PARSED_MESSAGES, UPSERTED_READINGS
from gustline.plans.sinks import path_exists
from gustline.session import fresh_dir
from gustline.sources import tables

# Table name -> (columns, partition columns).
TABLES = {
    "raw_weather_data": (
        "wsid STRING, date STRING, day INT, hour INT, temperature DOUBLE, dewpoint DOUBLE, "
        "pressure DOUBLE, wind_direction INT, wind_speed DOUBLE, sky_condition INT, "
        "sky_condition_text STRING, one_hour_precip DOUBLE, six_hour_precip DOUBLE, "
        "arrival_time TIMESTAMP, arrival_topic STRING, arrival_partition INT, arrival_offset BIGINT, "
        "year INT, month INT",
        "year, month"),
    "monthly_aggregate_temperature": (
        "wsid STRING, high DOUBLE, low DOUBLE, mean DOUBLE, variance DOUBLE, stdev DOUBLE, "
        "update_time TIMESTAMP, year INT, month INT",
        "year, month"),
    "moving_average_temperature": (
        "wsid STRING, event_time TIMESTAMP, temperature_moving_avg DOUBLE, readings BIGINT, "
        "event_day DATE",
        "event_day"),
}


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and the pipeline's tables if they do not exist;
    returns the qualified table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table, (columns, partitions) in TABLES.items():
        name = f"`{database}`.`{table}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"PARTITIONED BY ({partitions}) LOCATION '{location.rstrip('/')}/{table}'")
        names.append(f"{database}.{table}")
    return names


def recover_tables(spark: SparkSession, database: str, location: str) -> None:
    """Make the tables at ``location`` show what jobs have written there."""
    for table in TABLES:
        if path_exists(spark, f"{location.rstrip('/')}/{table}"):
            spark.sql(f"ALTER TABLE `{database}`.`{table}` RECOVER PARTITIONS")


def _fill(rows: DataFrame, table: str, sort_by: list[str]) -> None:
    """Add ``rows`` to a catalog table, in the order that its files keep."""
    columns = rows.sparkSession.table(table).columns
    (rows.select(*columns).repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
     .write.insertInto(table))


def reset_tables(spark: SparkSession, database: str) -> None:
    """Drop the pipeline's tables (explicit reset only).  External tables
    keep their files; the namespace itself is left in place."""
    for table in TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")


# Table name -> the columns that hold its highest and lowest temperatures.
EXTREMES = {
    "raw_weather_data": ("temperature", "temperature"),
    "monthly_aggregate_temperature": ("high", "low"),
    "moving_average_temperature": ("temperature_moving_avg", "temperature_moving_avg"),
}


def station_extremes(spark: SparkSession, database: str) -> DataFrame:
    """Rows and temperature range per table and station; a NaN makes both ends
    of the range NaN."""
    parts = []
    for table, (high, low) in EXTREMES.items():
        lowest = F.when(F.isnan(F.max(low)), float("nan")).otherwise(F.min(low))
        parts.append(spark.table(f"`{database}`.`{table}`").groupBy("wsid").agg(
            F.count("*").alias("row_count"), F.max(high).alias("high"), lowest.alias("low"))
            .select(F.lit(table).alias("table_name"), "wsid", "row_count", "high", "low"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def tables_rebuild(spark: SparkSession, base_dir: str, database: str = "weather",
                   location: str | None = None) -> DataFrame:
    """Drop the pipeline's tables, create them anew at a fresh ``location`` and
    fill them from the topics' whole history; reports what each then holds."""
    reset_tables(spark, database)
    create_tables(spark, database, location or fresh_dir(spark, "weather-tables"))
    raw, monthly, averages = [f"`{database}`.`{t}`" for t in TABLES]
    readings = ingest.parse_readings(tables.weather_messages(spark, base_dir))
    _fill(upsert.raw_upsert(readings, keep_arrival=True), raw, ["year", "month", "wsid", "day", "hour"])
    _fill(stats.monthly_statistics(spark.table(raw)), monthly, ["year", "month", "wsid"])
    _fill(windows.moving_average(readings).withColumn("event_day", utc_day(F.col("event_time"))),
          averages, ["event_day", "wsid", "event_time"])
    return station_extremes(spark, database)


# DuckDB statement of the same report.
STATION_EXTREMES_SQL = f"""WITH {PARSED_MESSAGES}, {UPSERTED_READINGS},
held AS (
  SELECT 'raw_weather_data' AS table_name, wsid, temperature AS high, temperature AS low FROM upserted
  UNION ALL
  SELECT 'monthly_aggregate_temperature', wsid, max(temperature),
         CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END
  FROM upserted WHERE temperature IS NOT NULL GROUP BY wsid, year, month
  UNION ALL
  SELECT 'moving_average_temperature', wsid, temperature_moving_avg, temperature_moving_avg
  FROM ({SLIDING_MEAN_BY_KEY_SQL}))
SELECT table_name, wsid, count(*) AS row_count, max(high) AS high,
       CASE WHEN bool_or(isnan(low)) THEN 'NaN'::DOUBLE ELSE min(low) END AS low
FROM held GROUP BY ALL"""
