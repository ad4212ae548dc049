"""The analyzer without waiting: every batch publishes, later batches correct.

Each micro-batch, or each run of a scheduled job that drains its input and
ends, stores its readings by hour and works out again only the windows they
fall into, with what is stored around them.  No reading is too late to count:
however old, it brings its windows' means up to date, and the alarms that this
changes are published as actions: ``raised`` for a message that alarms now and
didn't before, ``withdrawn`` for one that no longer does.  An outlier is
published with the batch that brings it, even if no message follows.

What held before a batch is worked out from the readings of earlier batches,
not remembered, and every output is a folder per batch.  So a batch that is
repeated after a failure writes the same actions over its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.timeslots import (HOUR_US, parse_duration_us, slot_end, slot_of,
                                          truncate_to)
from gustline.operators import alarms, windows
from gustline.plans.sinks import path_exists
from gustline.schemas import ALARM_TOPIC
from gustline.sources.topics import Topics
from gustline.streaming import analyzer

READING_LOG_SCHEMA = ("g string, timestamp timestamp, topic string, partition int, offset long, "
                      "temperature double, batch long, hour long")
ACTION_SCHEMA = ("run timestamp, topic string, partition int, offset long, action string, "
                 "key string, event_time timestamp, moving_avg double, temperature double, "
                 "batch long")
MESSAGE = ["topic", "partition", "offset"]
# Above this many hours a batch reads the stored hours between its first and last.
LISTED_HOURS = 1000


def _store_readings(batch: DataFrame, settings: analyzer.AnalyzerSettings, folder: str,
                    batch_id: int) -> None:
    readings = analyzer.with_groups(batch, settings).where("g_ok").select(
        "g", "timestamp", *MESSAGE, "temperature",
        slot_of(F.col("timestamp"), HOUR_US).alias("hour"))
    readings.write.mode("overwrite").partitionBy("hour").parquet(f"{folder}/batch={batch_id}")


def _stored_around(spark: SparkSession, folder: str, batch_id: int, window_us: int) -> DataFrame:
    """The stored readings up to a batch, of the hours that its windows reach."""
    stored = (spark.read.schema(READING_LOG_SCHEMA).parquet(folder)
              .where(F.col("batch") <= batch_id))
    own = stored.where(F.col("batch") == batch_id)
    reach = window_us // HOUR_US + 1
    near = own.select("hour").distinct().select(F.explode(F.sequence(
        F.col("hour") - reach, F.col("hour") + reach)).alias("hour")).distinct()
    hours = [row["hour"] for row in near.limit(LISTED_HOURS + 1).collect()]
    if len(hours) <= LISTED_HOURS:
        return stored.where(F.col("hour").isin(hours))
    first, last = near.agg(F.min("hour"), F.max("hour")).first()
    return stored.where(F.col("hour").between(first, last))


def readings_near(readings: DataFrame, batch_id: int,
                  settings: analyzer.AnalyzerSettings) -> DataFrame:
    """The ``readings`` that share a window with one of batch ``batch_id``;
    ``changed`` marks those whose own mean the batch changes.

    A reading changes the n windows from its own slot on, and these hold
    readings from n - 1 slots before it."""
    slide_us, n = windows.window_slots(settings.window, settings.slide)
    slotted = readings.withColumn("slot", slot_of(F.col("timestamp"), slide_us))
    touched = (slotted.where(F.col("batch") == batch_id).select("g", "slot").distinct()
               .select("g", "slot", F.explode(F.sequence(F.lit(1 - n), F.lit(n - 1))).alias("step"))
               .groupBy("g", (F.col("slot") + F.col("step")).alias("slot"))
               .agg(F.max(F.col("step") >= 0).alias("changed")))
    return slotted.join(touched, ["g", "slot"])


def corrected_windows(near: DataFrame, batch_id: int,
                      settings: analyzer.AnalyzerSettings) -> tuple[DataFrame, DataFrame]:
    """What batch ``batch_id`` changes, given ``readings_near`` it: the new
    moving averages, and the alarm actions."""
    slide_us, n = windows.window_slots(settings.window, settings.slide)
    changed = near.where(F.col("batch") == batch_id).select("g", "slot").distinct().select(
        "g", F.explode(F.sequence(F.col("slot"), F.col("slot") + (n - 1))).alias("slot")).distinct()
    points = near.select("g", "slot", F.col("temperature").alias("v"))
    means = (windows.slot_means(points, n, windows.block_slots(slide_us, n))
             .join(changed, ["g", "slot"]).select(
                 F.col("g").alias("wsid"), slot_end(F.col("slot"), slide_us).alias("event_time"),
                 F.col("mean").alias("temperature_moving_avg"), "readings"))

    def judged(rows: DataFrame) -> DataFrame:
        found = alarms.readings_with_means(rows, F.col("g"), F.col("timestamp"), slide_us, n)
        return found.where("changed").withColumn("alarms", F.coalesce(alarms.is_outlier(
            F.col("temperature"), F.col("_mean"), settings.threshold, settings.band), F.lit(False)))

    before = judged(near.where(F.col("batch") < batch_id)).where("alarms").select(
        *MESSAGE, F.lit(True).alias("alarmed"))
    actions = (judged(near).join(before, MESSAGE, "left")
               .withColumn("alarmed", F.coalesce("alarmed", F.lit(False)))
               .where("alarms != alarmed").select(
                   *MESSAGE, F.when(F.col("alarms"), "raised").otherwise("withdrawn").alias("action"),
                   F.col("_g").alias("key"), slot_end(F.col("_slot"), slide_us).alias("event_time"),
                   F.col("_mean").alias("moving_avg"), "temperature"))
    return means, actions


def action_text(settings: analyzer.AnalyzerSettings) -> Column:
    """An action as a message: the alarm's own text, marked if it is withdrawn."""
    text = alarms.alarm_text(alarms.TOPIC_TEMPLATE.replace("temperature", settings.field_name),
                             F.col("key"), F.col("moving_avg"), F.col("temperature"))
    return F.when(F.col("action") == "raised", text).otherwise(F.concat(F.lit("WITHDRAWN "), text))


def _correcting_batch(paths: analyzer.AnalyzerPaths, settings: analyzer.AnalyzerSettings,
                      publish: Topics | None):
    folder, sent = f"{paths.root}/analyzed_readings", f"{paths.root}/sent_batches"
    window_us = parse_duration_us(settings.window)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = batch.agg(F.max("timestamp")).first()[0]
        if run is None:
            return
        _store_readings(batch, settings, folder, batch_id)
        near = readings_near(_stored_around(spark, folder, batch_id, window_us), batch_id,
                             settings).persist()
        target = f"{paths.alarm_actions}/batch={batch_id}"
        try:
            means, actions = corrected_windows(near, batch_id, settings)
            analyzer.write_moving_average(means, paths, batch_id)
            actions.select(truncate_to(F.lit(run), HOUR_US).alias("run"), "*").write.mode(
                "overwrite").parquet(target)
        finally:
            near.unpersist()
        written = spark.read.schema(ACTION_SCHEMA).parquet(target)
        # A repeated batch sends nothing that was sent before.
        if publish is not None and not path_exists(spark, f"{sent}/batch={batch_id}"):
            publish.write(written.select(
                F.lit(None).cast("string").alias("key"), action_text(settings).alias("value"),
                F.lit(ALARM_TOPIC).alias("topic")))
            spark.range(1).write.mode("overwrite").parquet(f"{sent}/batch={batch_id}")
        if settings.echo:
            written.select(action_text(settings)).foreachPartition(analyzer.print_lines)
    return write


def start_correcting_query(messages: DataFrame, paths: analyzer.AnalyzerPaths,
                           settings: analyzer.AnalyzerSettings, trigger: dict,
                           publish: Topics | None = None) -> StreamingQuery:
    """Moving averages and alarm actions, brought up to date by every batch."""
    return (messages.writeStream.foreachBatch(_correcting_batch(paths, settings, publish))
            .option("checkpointLocation", paths.checkpoint("corrections"))
            .trigger(**trigger).start())


def run_correcting_analyzer(messages: DataFrame, paths: analyzer.AnalyzerPaths,
                            settings: analyzer.AnalyzerSettings | None = None,
                            trigger: dict | None = None,
                            publish: Topics | None = None) -> dict[str, StreamingQuery]:
    """Store readings, rejects, means and alarm actions of a message stream.

    By default this drains the stream and ends; run again, it goes on where it
    ended.  With another trigger the queries keep running.
    """
    settings, trigger = settings or analyzer.AnalyzerSettings(), trigger or {"availableNow": True}
    running = {"raw": analyzer.start_raw_query(messages, paths, trigger),
               "corrections": start_correcting_query(messages, paths, settings, trigger, publish)}
    if trigger.get("availableNow"):
        for query in running.values():
            query.awaitTermination()
    return running


def read_actions(spark: SparkSession, paths: analyzer.AnalyzerPaths) -> DataFrame:
    """Every alarm action so far, ``run`` being the hour its batch had reached."""
    columns = ACTION_SCHEMA.rsplit(",", 1)[0]
    if not path_exists(spark, paths.alarm_actions):
        return spark.createDataFrame([], columns)
    return spark.read.schema(ACTION_SCHEMA).parquet(paths.alarm_actions).drop("batch")


def standing_alarms(spark: SparkSession, paths: analyzer.AnalyzerPaths) -> DataFrame:
    """The messages that alarm by all that has been read: those whose last
    action raised them, with the mean that they had then."""
    if not path_exists(spark, paths.alarm_actions):
        return read_actions(spark, paths)
    actions = spark.read.schema(ACTION_SCHEMA).parquet(paths.alarm_actions)
    last = actions.groupBy(*MESSAGE).agg(F.max_by(F.struct(
        "run", "action", "key", "event_time", "moving_avg", "temperature"), "batch").alias("last"))
    return last.where("last.action = 'raised'").select(*MESSAGE, "last.*")
