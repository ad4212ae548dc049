"""Point reads and monthly jobs on a small store whose results are worked out
by hand."""

from __future__ import annotations

import datetime

import pytest

from gustline.plans import reads
from gustline.schemas import MESSAGE_SCHEMA
from gustline.session import fresh_dir

T0 = datetime.datetime(2025, 3, 9)
LOG = ("wsid string, date string, year int, month int, day int, hour int, temperature double,"
       " dewpoint double, pressure double, wind_direction int, wind_speed double, sky_condition int,"
       " sky_condition_text string, one_hour_precip double, six_hour_precip double,"
       " written_at timestamp")


@pytest.fixture(scope="module")
def store(spark):
    """Made-up writes (station, date, day, hour, temperature, minute of the
    write) and one message that replaces the first of them."""
    base = fresh_dir(spark, "values-test")
    writes = [("A", "2025-03-01", 1, 5, 1.0, 0), ("A", "2025-03-01", 1, 5, 3.0, 9),
              ("A", "2025-03-01", 1, 23, 5.0, 1), ("A", "2025-3-1", 1, 5, 7.0, 2),
              ("A", "2025-03-02", 2, 0, None, 3), ("B", "2025-03-01", 1, 5, -4.0, 4)]
    rows = [(w, d, 2025, 3, day, hour, t, 0.0, 1000.0, 90, 1.0, 2, "0.0", 0.0, 0.0,
             T0 + datetime.timedelta(minutes=m)) for w, d, day, hour, t, m in writes]
    spark.createDataFrame(rows, LOG).write.parquet(f"{base}/reading_log.parquet")
    message = ("A", "A,2025,03,01,05,9.0,0,1000,90,1,2,0,0", "weather.rawdata", 0, 0, T0)
    spark.createDataFrame([message], MESSAGE_SCHEMA).write.parquet(f"{base}/weather_messages.parquet")
    return base


def _rows(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_station_reads_serve_the_latest_write_in_order(spark, store):
    day = reads.station_day_readings(spark, store).orderBy("position")
    assert _rows(day, "position", "wsid", "date", "hour", "temperature") == [
        (1, "A", "2025-03-01", 23, 5.0), (2, "A", "2025-03-01", 5, 3.0)]
    station = reads.station_readings(spark, store)
    assert sorted(_rows(station, "date", "hour", "temperature")) == [
        ("2025-03-01", 5, 3.0), ("2025-03-01", 23, 5.0), ("2025-03-02", 0, None), ("2025-3-1", 5, 7.0)]
