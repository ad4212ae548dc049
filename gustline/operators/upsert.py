"""Last write wins per primary key.

A key-value store overwrites a row when its key is written again.  On
append-only files we keep every write together with a total order and
resolve on read: per key, the row with the greatest order wins.  This is one
``groupBy`` with ``max_by``, which aggregates partially on the map side, so a
key written many times costs one row per task before the shuffle and no key
is ever gathered whole in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.schemas import ARRIVAL_ORDER, READING_COLUMNS, READING_KEY


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order``.

    ``order`` columns compare left to right; nulls sort first.  Returns the
    key columns followed by ``columns`` (default: all non-key columns).
    """
    key = list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in key]
    winner = F.max_by(F.struct(*columns), F.struct(*order)).alias("_winner")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col("_winner." + c).alias(c) for c in columns])


ARRIVAL_COLUMNS = ["arrival_time", "arrival_topic", "arrival_partition", "arrival_offset"]


def raw_upsert(readings: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Parsed readings reduced to the latest message per station-hour key.

    Messages order by producer time, then topic, partition and offset, so a
    later bulk resend replaces earlier values and the result does not depend
    on how the input was ordered or split.  With ``keep_arrival`` the
    winner's position is kept (``arrival_*``), so that a later run that
    appends more messages resolves the same winner.
    """
    values = [c for c in READING_COLUMNS if c not in READING_KEY]
    ordered = readings.select(*READING_COLUMNS, *[F.col(a).alias(b) for a, b in
                                                  zip(ARRIVAL_ORDER, ARRIVAL_COLUMNS)])
    latest = latest_per_key(ordered, READING_KEY, ARRIVAL_COLUMNS,
                            values + (ARRIVAL_COLUMNS if keep_arrival else []))
    return latest.select(*READING_COLUMNS, *(ARRIVAL_COLUMNS if keep_arrival else []))


def compact_reading_log(log: DataFrame) -> DataFrame:
    """The readings store reduced to its latest write per key (nulls kept)."""
    values = [c for c in READING_COLUMNS if c not in READING_KEY] + ["written_at"]
    latest = latest_per_key(log, READING_KEY, ["written_at"], values)
    return latest.select(*READING_COLUMNS, "written_at")


def merge_into_store(stored_log: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert new topic readings into the stored readings, in one shuffle.

    Stored writes and new messages are unioned and resolved together: any
    new message beats every stored row (it is written now), new messages
    among themselves follow arrival order, stored rows their ``written_at``.
    The result carries ``written_at`` (the run's time for new rows) and
    ``source`` = ``topic`` or ``store``.  Passing the unresolved log works
    too: compaction and merge then happen in the same aggregation.
    """
    values = [c for c in READING_COLUMNS if c not in READING_KEY] + ["written_at"]
    stored = stored_log.select(
        *READING_COLUMNS, "written_at",
        F.lit(0).alias("_rank"), F.col("written_at").alias("_time"),
        F.lit(None).cast("string").alias("_topic"), F.lit(None).cast("int").alias("_partition"),
        F.lit(None).cast("long").alias("_offset"), F.lit("store").alias("source"))
    fresh = readings.select(
        *READING_COLUMNS, F.current_timestamp().alias("written_at"),
        F.lit(1).alias("_rank"), F.col("timestamp").alias("_time"),
        F.col("topic").alias("_topic"), F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"), F.lit("topic").alias("source"))
    both = stored.unionByName(fresh)
    latest = latest_per_key(both, READING_KEY,
                            ["_rank", "_time", "_topic", "_partition", "_offset"],
                            values + ["source"])
    return latest.select(*READING_COLUMNS, "written_at", "source")
