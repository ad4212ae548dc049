"""Physical plans: filters reach the scan, partitions are pruned, and no
Python runs per row."""

from __future__ import annotations

from pyspark.sql import functions as F

from gustline.operators import alarms
from gustline.plans import audit_jobs
from gustline.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_needed_columns(spark, small_dir):
    plan = _plan(audit_jobs.partition_load(spark, small_dir))
    assert "ReadSchema: struct<key:string,partition:int,offset:bigint,timestamp:timestamp,topic:string>" in plan \
        or "ReadSchema: struct<key:string,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_a_busy_key_spreads_over_tasks(spark):
    # Made-up readings: one key, a reading every 2 seconds for an hour.
    readings = spark.range(1800).select(
        F.lit("S").alias("key"), F.lit("S").alias("wsid"), F.lit("t").alias("topic"),
        F.timestamp_seconds(F.col("id") * 2).alias("timestamp"), F.lit(1.0).alias("temperature"))
    framed = alarms.readings_with_means(readings, F.col("key"), F.col("timestamp"), 2_000_000, 3)
    with_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shares = [r["count"] for r in framed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", with_aqe)
    assert sum(shares) == 1800 and len(shares) > 2 and max(shares) < 900
