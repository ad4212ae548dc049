"""Point reads the tables' keys and clustering orders serve.

Each read filters on the station first, so Catalyst pushes the predicate
into the scan (Parquet min/max statistics skip files of other stations when
tables are written station-sorted), and only the small remainder is ordered.
Parameters left out default to the busiest station (or station and date),
ties to the smallest.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import ingest, upsert, windows
from gustline.operators.ranking import with_positions
from gustline.plans.analysis_jobs import SLIDING_MEAN_BY_KEY_SQL
from gustline.schemas import MONTHLY_COLUMNS, READING_COLUMNS
from gustline.sources import tables


def _utc_micros(text: str) -> int:
    """Microseconds since the epoch of a UTC date-time string."""
    moment = datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)
    return int(moment.timestamp()) * 1_000_000 + moment.microsecond


def busiest(df: DataFrame, columns: list[str]) -> tuple:
    """The value of ``columns`` with the most rows, ties to the smallest."""
    row = (df.groupBy(*columns).count()
           .orderBy(F.desc("count"), *[F.asc(c) for c in columns]).first())
    if row is None:
        raise ValueError("the table is empty")
    return tuple(row[c] for c in columns)


def _ranked(df: DataFrame, order: list) -> DataFrame:
    """Rows in ``order`` with their 1-based position, numbered across tasks."""
    return with_positions(df, order)


def station_day_readings(spark: SparkSession, base_dir: str, station: str | None = None,
                         date: str | None = None) -> DataFrame:
    """One station's current readings for one date string, newest hour first."""
    log_df = tables.reading_log(spark, base_dir)
    if station is None or date is None:
        station, date = busiest(upsert.compact_reading_log(log_df), ["wsid", "date"])
    rows = upsert.compact_reading_log(
        log_df.where((F.col("wsid") == station) & (F.col("date") == date)))
    ranked = _ranked(rows, [F.desc("year"), F.desc("month"), F.desc("day"), F.desc("hour")])
    return ranked.select("position", *READING_COLUMNS, "written_at")


def station_readings(spark: SparkSession, base_dir: str, station: str | None = None) -> DataFrame:
    """All current readings of one station, every date spelling included."""
    log_df = tables.reading_log(spark, base_dir)
    if station is None:
        (station,) = busiest(upsert.compact_reading_log(log_df), ["wsid"])
    return upsert.compact_reading_log(log_df.where(F.col("wsid") == station))


def station_monthly_history(spark: SparkSession, base_dir: str, station: str | None = None) -> DataFrame:
    """One station's monthly statistics, newest month first."""
    monthly = tables.monthly_summary(spark, base_dir)
    if station is None:
        (station,) = busiest(monthly, ["wsid"])
    rows = monthly.where(F.col("wsid") == station).select(*MONTHLY_COLUMNS)
    return _ranked(rows, [F.desc("year"), F.desc("month")]).select("position", *MONTHLY_COLUMNS)


def station_moving_average(spark: SparkSession, base_dir: str, station: str | None = None,
                           start: str = "2026-03-02 00:00:00", end: str = "2026-03-03 00:00:00",
                           window: str = "6 seconds", slide: str = "2 seconds") -> DataFrame:
    """One key's moving-average series over [start, end) in time order.

    The key filter is applied to the readings before the windowed aggregate,
    so only that key's readings are aggregated.  ``start`` and ``end`` are
    UTC.
    """
    readings = ingest.parse_readings(tables.weather_messages(spark, base_dir))
    if station is None:
        (station,) = busiest(windows.moving_average(readings, window, slide), ["wsid"])
    mine = readings.where(windows.message_group() == station)
    series = windows.moving_average(mine, window, slide)
    lo, hi = F.timestamp_micros(F.lit(_utc_micros(start))), F.timestamp_micros(F.lit(_utc_micros(end)))
    in_range = series.where((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    return _ranked(in_range, [F.asc("event_time")]).select(
        "position", "wsid", "event_time", "temperature_moving_avg", "readings")


# DuckDB statements of the same results.

STATION_MONTHS_NEWEST_FIRST_SQL = """
WITH s AS (SELECT wsid FROM monthly_summary GROUP BY wsid ORDER BY count(*) DESC, wsid LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY year DESC, month DESC) AS INTEGER) AS position,
       wsid, year, month, high, low, mean, variance, stdev, update_time
FROM monthly_summary WHERE wsid = (SELECT wsid FROM s)"""

# The series of the key with the most moving-average rows over 2026-03-02.
KEY_SERIES_IN_RANGE_SQL = f"""
WITH series AS ({SLIDING_MEAN_BY_KEY_SQL}),
busiest AS (SELECT wsid FROM series GROUP BY wsid ORDER BY count(*) DESC, wsid LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY event_time) AS INTEGER) AS position,
       wsid, event_time, temperature_moving_avg, readings
FROM series
WHERE wsid = (SELECT wsid FROM busiest)
  AND event_time >= TIMESTAMP '2026-03-02 00:00:00' AND event_time < TIMESTAMP '2026-03-03 00:00:00'"""


def station_alarm_history(spark: SparkSession, base_dir: str, station: str | None = None,
                          window: str = "6 seconds", slide: str = "2 seconds",
                          threshold: float = 0.3) -> DataFrame:
    """One key's outlier alarms in time order (then by topic, partition and
    offset), numbered; the key defaults to the one with the most alarms.

    Only the key's readings are aggregated: the filter applies before the
    window means, which depend on that key's readings alone."""
    from gustline.operators import alarms
    readings = ingest.parse_readings(tables.weather_messages(spark, base_dir))
    if station is None:
        (station,) = busiest(alarms.outlier_alarms(readings, window, slide, threshold), ["key"])
    mine = readings.where(windows.message_group() == station)
    rows = alarms.outlier_alarms(mine, window, slide, threshold)
    return _ranked(rows, [F.col("event_time"), F.col("topic"), F.col("partition"), F.col("offset")]) \
        .select("position", *rows.columns)
