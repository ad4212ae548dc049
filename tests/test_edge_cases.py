"""Inputs at the edges: hostile numbers, tiny values, many months, no rows."""

from __future__ import annotations

import datetime
import itertools
import os
import time

from gustline.functions.wire import DOUBLE_PATTERN
from gustline.operators.alarms import readings_with_means
from gustline.operators.windows import exact_units, moving_average
from gustline.plans import ingest_jobs
from gustline.plans.sinks import write_table
from gustline.schemas import MESSAGE_SCHEMA
from gustline.session import fresh_dir
from gustline.sources.tables import reading_log
from pyspark.sql import functions as F

GOOD = "010010:99999,2025,3,1,6,5.0,1.0,1013.2,270,3.1,2,0.0,0.0"


def _messages(spark, folder, lines):
    when = datetime.datetime(2026, 3, 2)
    rows = [(line[:12], line, "weather.rawdata", 0, i, when) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/weather_messages.parquet")
    return str(folder)


def test_bad_line_of_long_numbers_fails_at_once(spark, tmp_path):
    # Made up: a line of 20-digit numbers that ends in a word.
    bad = "010010:99999,2025,3,1,6," + ",".join(["12345678901234567890"] * 7) + ",x"
    folder = _messages(spark, tmp_path, [GOOD, bad])
    ingest_jobs.parse_rejects(spark, folder).count()  # compiles the plan
    start = time.monotonic()
    assert ingest_jobs.parse_rejects(spark, folder).count() == 1
    assert time.monotonic() - start < 10
    values = spark.createDataFrame([("1.",), (".5",), ("1.5e3",), ("1..5",), (".",)], "v string")
    assert [r[0] for r in values.select(F.col("v").rlike(DOUBLE_PATTERN)).collect()] == [
        True, True, True, False, False]


def test_tiny_values_are_not_rounded_away(spark):
    values = spark.createDataFrame([(5e-10,), (0.1,), (-3.25,), (1e9,)], "v double")
    assert [r[0] for r in values.select(exact_units(F.col("v"))).collect()] == [
        None, 100_000, -3_250_000, None]


def test_many_stations_get_a_bloom_filter(spark):
    # With few stations a column chunk lists them all, and no filter is needed.
    path = fresh_dir(spark, "bloom-test")
    stations = spark.range(0, 300_000, 1, 1).select(F.sha1(F.col("id").cast("string")).alias("wsid"), "id")
    write_table(stations, path, find_by=["wsid"])
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    name = spark.read.parquet(path).select("_metadata.file_path").first()[0]
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
            jvm.org.apache.hadoop.fs.Path(name), conf))
    columns = reader.getFooter().getBlocks().get(0).getColumns()
    with_filter = {c.getPath().toDotString() for c in columns if c.getBloomFilterOffset() > 0}
    reader.close()
    assert with_filter == {"wsid"}


def test_means_of_any_size_do_not_depend_on_order(spark):
    t0 = datetime.datetime(2026, 3, 2)
    # Made-up readings; each list has one exact mean, whatever its order.
    cases = {"large": ([1e16, 1.0, -1e16], 1 / 3), "fine": ([0.1 + 0.2, 1e-15, -0.3], None),
             "mixed": ([12345678.25, 0.1, -12345678.25, 0.3], 0.1), "plain": ([0.1, 0.2, 0.3], 0.2)}
    for name, (values, mean) in cases.items():
        found = set()
        for order in itertools.permutations(values):
            rows = [("S", v, t0 + datetime.timedelta(milliseconds=i), "t", 0, i)
                    for i, v in enumerate(order)]
            readings = spark.createDataFrame(
                rows, "key string, temperature double, timestamp timestamp, topic string,"
                      " partition int, offset long").withColumn("wsid", F.lit("S")).repartition(2)
            found |= {r.temperature_moving_avg for r in moving_average(readings, "2 seconds").collect()}
            if len(order) == 3:
                found |= {r._mean for r in readings_with_means(
                    readings, F.col("key"), F.col("timestamp"), 2_000_000, 1).collect()}
        assert len(found) == 1 and (mean is None or found == {mean}), (name, found)
