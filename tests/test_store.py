"""Raw table upserts, store merge and monthly statistics."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from gustline.operators import stats, upsert
from gustline.schemas import READING_KEY

MONTHLY_VALUES = ["wsid", "year", "month", "high", "low", "mean", "variance", "stdev"]


def _busiest_month(spark, base_dir):
    from gustline.sources import tables
    row = (tables.reading_log(spark, base_dir).groupBy("year", "month").count()
           .orderBy(F.desc("count"), "year", "month").first())
    return row.year, row.month


def test_golden_monthly_statistics(spark):
    # Made-up temperatures of four stations in one month.
    rows = [("A", 2008, 3, float(t)) for t in (2, 4, 4, 4, 5, 5, 7, 9)] + [("B", 2008, 3, -3.0)]
    rows += [("N", 2008, 3, 1.0), ("N", 2008, 3, float("nan")), ("Z", 2008, 3, None)]
    df = spark.createDataFrame(rows, "wsid string, year int, month int, temperature double")
    out = {r.wsid: r for r in stats.monthly_statistics(df).collect()}
    assert (out["A"].high, out["A"].low, out["A"].mean, out["A"].variance, out["A"].stdev) == (9, 2, 5, 4, 2)
    assert (out["B"].high, out["B"].variance) == (-3, 0)
    assert all(v != v for v in (out["N"].high, out["N"].low, out["N"].mean, out["N"].stdev))
    assert "Z" not in out


def test_golden_upsert_overwrites_earlier_write(spark):
    # Made-up writes of one station-hour under two date spellings.
    t0 = datetime.datetime(2008, 3, 1, 0, 0)
    rows = [("A", "2008-03-01", 2008, 3, 1, 0, 99.0, t0),
            ("A", "2008-03-01", 2008, 3, 1, 0, 2.0, t0 + datetime.timedelta(hours=1)),
            ("A", "2008-3-1", 2008, 3, 1, 0, 7.0, t0)]
    df = spark.createDataFrame(rows, "wsid string, date string, year int, month int, day int, "
                                     "hour int, temperature double, written_at timestamp")
    out = upsert.latest_per_key(df, READING_KEY, ["written_at"], ["temperature"]).collect()
    assert sorted((r.date, r.temperature) for r in out) == [("2008-03-01", 2.0), ("2008-3-1", 7.0)]


def _canon(row):
    return tuple("NaN" if isinstance(v, float) and v != v else ("" if v is None else str(v)) for v in row)
