"""Audits, point reads and the feeder against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gustline.operators import audit
from gustline.plans import audit_jobs, feed_jobs, reads
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (audit_jobs.duplicate_messages, audit_jobs.REPEATED_LINES_SQL, ["topic", "key", "value"]),
    (audit_jobs.overwritten_readings, audit_jobs.REWRITTEN_KEYS_SQL,
     ["wsid", "date", "year", "month", "day", "hour"]),
    (audit_jobs.date_spelling_conflicts, audit_jobs.DATE_SPELLINGS_PER_HOUR_SQL,
     ["wsid", "year", "month", "day", "hour"]),
    (audit_jobs.key_wsid_mismatch, audit_jobs.KEY_STATION_MISMATCH_SQL, ["key", "wsid"]),
    (audit_jobs.station_coverage, audit_jobs.HOURS_COVERED_PER_MONTH_SQL, ["wsid", "year", "month"]),
    (audit_jobs.station_outages, audit_jobs.SILENT_HOURS_SQL, ["wsid", "first_missing"]),
    (audit_jobs.out_of_order_readings,audit_jobs.LATE_ARRIVALS_PER_STATION_SQL, ["wsid"]),
    (audit_jobs.partition_load, audit_jobs.PARTITION_LOAD_SQL, ["topic", "partition"]),
    (audit_jobs.feed_rate, audit_jobs.MESSAGES_PER_SECOND_SQL, ["topic", "second"]),
    (audit_jobs.feed_file_summary, audit_jobs.FEED_FILES_SQL, ["folder", "file_name"]),
    (reads.station_monthly_history, reads.STATION_MONTHS_NEWEST_FIRST_SQL, ["year", "month"]),
    (feed_jobs.feed_publish, feed_jobs.KEYED_FEED_MESSAGES_SQL, ["folder", "file_name", "line_no"]),
    (feed_jobs.publish_constant_key, feed_jobs.CONSTANT_KEY_FEED_MESSAGES_SQL,
     ["folder", "file_name", "line_no"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, query, sql, key):
    assert_same_rows(query(spark, medium_dir), duckdb_result(medium_dir, sql), key)


def test_out_of_order_chunks_do_not_change_the_answer(spark, medium_dir):
    from gustline.operators import ingest
    from gustline.sources import tables
    readings = ingest.parse_readings(tables.weather_messages(spark, medium_dir))
    fine = {tuple(r) for r in audit.out_of_order_readings(readings, 1).collect()}
    coarse = {tuple(r) for r in audit.out_of_order_readings(readings, 86400).collect()}
    assert fine == coarse


def test_out_of_order_golden(spark):
    # Made-up readings of one station: hours 5, 3, 4, 9, 1 in arrival order.
    hours = [5, 3, 4, 9, 1]
    rows = [Row(wsid="S", year=2024, month=1, day=1, hour=h, topic="t", partition=0, offset=i)
            for i, h in enumerate(hours)]
    df = (spark.createDataFrame(rows)
          .withColumn("timestamp", F.timestamp_seconds(F.col("offset") * 40)))
    (row,) = audit.out_of_order_readings(df, 60).collect()
    assert (row.readings, row.out_of_order, row.max_lag_hours) == (5, 3, 8)


def test_station_reads_on_busiest_station(spark, medium_dir):
    day = reads.station_day_readings(spark, medium_dir).collect()
    assert [r.position for r in day] == list(range(1, len(day) + 1))
    hours = [(r.year, r.month, r.day, r.hour) for r in day]
    assert hours == sorted(hours, reverse=True)
    assert len({(r.wsid, r.date) for r in day}) == 1
    station = reads.station_readings(spark, medium_dir)
    assert station.select("wsid").distinct().count() == 1
    series = reads.station_moving_average(spark, medium_dir).collect()
    assert [r.position for r in series] == list(range(1, len(series) + 1))
    assert [r.event_time for r in series] == sorted(r.event_time for r in series)


def test_positions_follow_the_order_across_partitions(spark):
    from gustline.operators.ranking import with_positions
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    out = with_positions(df.repartition(7), [F.desc("v")]).collect()
    assert sorted((r.position, r.v) for r in out) == [(i + 1, 4999 - i) for i in range(5000)]
    assert with_positions(df.where("v < 0"), [F.col("v")]).count() == 0


def test_feed_order_survives_a_hot_key(spark):
    from gustline.plans import feed_jobs
    # Made-up feed: one key holds most lines, spread over several files.
    rows = [("samples", f"f{f}.csv", n, f"HOT,{f},{n}") for f in range(5) for n in range(1, 201)]
    rows += [("samples", "g.csv", n, f"K{n % 3},{n}") for n in range(1, 31)]
    lines = spark.createDataFrame(rows, "folder string, file_name string, line_no int, line string")
    laid_out = feed_jobs.feed_messages(lines)
    # Small input: keep AQE from merging the range partitions into one.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        tagged = laid_out.withColumn("_part", F.spark_partition_id()).withColumn(
            "_seq", F.monotonically_increasing_id()).collect()
    finally:
        spark.conf.set(key, previous)
    hot = [r for r in tagged if r.key == "HOT"]
    assert len({r._part for r in hot}) > 1
    order = [(r.file_name, r.line_no) for r in sorted(hot, key=lambda r: r._seq)]
    assert order == sorted(order)


def test_date_spelling_conflicts_where_they_occur(spark, large_dir):
    # sf0.01 happens to hold no conflicting spellings; sf0.1 holds some.
    got = audit_jobs.date_spelling_conflicts(spark, large_dir)
    expected = duckdb_result(large_dir, audit_jobs.DATE_SPELLINGS_PER_HOUR_SQL)
    assert len(expected) > 0
    assert_same_rows(got, expected, ["wsid", "year", "month", "day", "hour"])


def test_feed_publish_keeps_each_keys_line_order(spark, medium_dir):
    from gustline.plans import feed_jobs
    from gustline.session import fresh_dir
    path = fresh_dir(spark, "feed-order")
    feed_jobs.feed_publish(spark, medium_dir, topic_path=path).count()
    sent = (spark.read.parquet(path)
            .select("key", "file_name", "line_no", "_metadata.file_name", "_metadata.row_index")
            .toDF("key", "file_name", "line_no", "part", "row").collect())
    by_key = {}
    for r in sorted(sent, key=lambda r: (r.part, r.row)):
        by_key.setdefault(r.key, []).append((r.file_name, r.line_no))
    assert by_key and all(lines == sorted(lines) for lines in by_key.values())
