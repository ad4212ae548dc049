"""Sliding and tumbling means per key.

A window of ``n`` slides is computed pane by pane ("no pane, no gain"):
readings are summed per (group, slide) pane, each pane is copied into the
``n`` windows that contain it, and the copies are combined per (group,
window).  A hot key costs one row per pane, not per reading, and is spread
over tasks by time.  Each reading weighs one; a NaN makes its windows' means NaN.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.timeslots import (HOUR_US, floor_div, observation_time,
                                          parse_duration_us, slot_end, slot_of)


def message_group() -> Column:
    """The analyzer's group: the message key, or the line's station id where
    the key is null."""
    return F.coalesce(F.col("key"), F.col("wsid"))


def window_slots(window: str | int, slide: str | int) -> tuple[int, int]:
    """(slide in microseconds, slides per window); the slide must divide the
    window."""
    window_us, slide_us = parse_duration_us(window), parse_duration_us(slide)
    if slide_us <= 0 or window_us % slide_us:
        raise ValueError(f"slide {slide!r} must divide window {window!r}")
    return slide_us, window_us // slide_us


# A mean does not depend on the order or grouping of its readings.  Values with
# at most six decimals and magnitude below 1e7 are summed as integers of
# micro-units, which is cheap and serves nearly all readings.  Other values are
# summed as decimals of 18 places, below 1e19 in all; readings that need more
# (and NaN and infinities) leave their windows to the double sum.
MEAN_SCALE = 1_000_000
MEAN_EXACT_LIMIT = 1e7
WIDE = "decimal(38,18)"
MEAN_SUMS = ["_exact_sum", "_exact_n", "_wide_sum", "_wide_n", "_double_sum", "readings"]


def exact_units(v: Column) -> Column:
    """``v`` in integer micro-units when they give back ``v`` itself, else null.

    ``rint`` rather than ``round``: Spark rounds doubles through BigDecimal,
    which is far slower, and either serves to test exactness."""
    scaled = F.rint(v * MEAN_SCALE)
    exact = (F.abs(v) < MEAN_EXACT_LIMIT) & (scaled / MEAN_SCALE == v)
    return F.when(exact, scaled.cast("long"))


def wide_value(v: Column) -> Column:
    """``v`` as a decimal when that gives back ``v`` itself and micro-units
    don't, else null."""
    wide = v.try_cast(WIDE)
    return F.when(exact_units(v).isNull(), F.when(wide.cast("double") == v, wide))


def mean_parts(v: Column) -> dict[str, Column]:
    """Named, unaliased aggregates of an order-independent mean of ``v``,
    usable in ``agg`` or ``over`` a window."""
    units, wide = exact_units(v), wide_value(v)
    return dict(zip(MEAN_SUMS, [F.try_sum(units), F.count(units), F.try_sum(wide), F.count(wide),
                                F.sum(v), F.count(F.lit(1))]))


def mean_aggregates(v: Column) -> list[Column]:
    """Partial-aggregatable parts of an order-independent mean of ``v``."""
    return [agg.alias(name) for name, agg in mean_parts(v).items()]


def merged_aggregates() -> list[Column]:
    """The parts of the mean of several groups together."""
    return [(F.try_sum if name in ("_exact_sum", "_wide_sum") else F.sum)(name).alias(name)
            for name in MEAN_SUMS]


def mean_from_aggregates() -> Column:
    units, wide = F.col("_exact_sum"), F.col("_wide_sum")
    narrow = (F.col("_exact_n") == F.col("readings")) & units.isNotNull()
    micro = F.when(F.col("_exact_n") == 0, 0).otherwise(units).cast("decimal(19,0)")
    # These types leave room for the sum of both without rounding.
    both = wide.try_cast("decimal(37,18)") + (micro * F.lit(Decimal("0.000001"))).cast("decimal(25,6)")
    total = F.when(F.col("_exact_n") + F.col("_wide_n") == F.col("readings"), both.cast("double"))
    return F.when(narrow, units / (F.col("readings") * F.lit(float(MEAN_SCALE)))) \
        .otherwise(F.coalesce(total, F.col("_double_sum")) / F.col("readings"))


def grouped_mean(df: DataFrame, group: list[str], v: str = "v") -> DataFrame:
    """Mean (order-independent) and count of ``v`` per group."""
    return (df.groupBy(*group).agg(*mean_aggregates(F.col(v)))
            .select(*group, mean_from_aggregates().alias("mean"), "readings"))


def block_slots(slide_us: int, n: int) -> int:
    """Slides per time block: at least 32 windows and at least an hour."""
    return max(32 * n, 3_600_000_000 // slide_us)


def slot_means(points: DataFrame, n: int, blocks: int = 1024) -> DataFrame:
    """Mean and count per (g, slot) over slots ``slot-n+1 .. slot``.

    ``points`` has columns g, slot and v.  One row per (g, slot) with at
    least one point in range, so a group keeps emitting for n-1 slots after
    its last point.

    Points are first summed per (g, slot) pane, which merges repeated
    readings and bounds the rows of any group by its number of slots, not
    its message rate; only the panes are copied into their n windows.

    Readings are summed within their tasks before anything is shuffled.  The
    panes then move once, to tasks that each hold a group's time block of
    ``blocks`` slots (a pane whose windows reach into the next block goes to
    both), and are copied into their windows there.
    """
    panes = points.groupBy("g", "slot").agg(*mean_aggregates(F.col("v")))
    if n > 1:
        slot, block, last = F.col("slot"), F.col("_block"), F.col("slot") + (n - 1)
        placed = panes.select("g", "slot", *MEAN_SUMS, F.explode(F.sequence(
            floor_div(slot, blocks), floor_div(last, blocks))).alias("_block")
        ).repartition("g", "_block")
        copies = placed.select("g", "_block", *MEAN_SUMS, F.explode(F.sequence(
            F.greatest(slot, block * blocks), F.least(last, (block + 1) * blocks - 1))).alias("slot"))
        panes = copies.groupBy("g", "_block", "slot").agg(*merged_aggregates())
    return panes.select("g", "slot", mean_from_aggregates().alias("mean"), "readings")


def sliding_mean(readings: DataFrame, group: Column, time: Column, value: Column,
                 window: str | int = "6 seconds", slide: str | int = "2 seconds",
                 value_name: str = "temperature_moving_avg") -> DataFrame:
    """One row per group and slide with readings in the last window.

    Columns: wsid (the group), event_time (end of the slide), the mean as
    ``value_name`` and readings (how many were averaged).
    """
    slide_us, n = window_slots(window, slide)
    points = readings.select(group.alias("g"), slot_of(time, slide_us).alias("slot"),
                             value.alias("v"))
    means = slot_means(points.where(F.col("slot").isNotNull()), n, block_slots(slide_us, n))
    return means.select(F.col("g").alias("wsid"), slot_end(F.col("slot"), slide_us).alias("event_time"),
                        F.col("mean").alias(value_name), "readings")


def moving_average(readings: DataFrame, window: str = "6 seconds", slide: str = "2 seconds",
                   by: str = "key") -> DataFrame:
    """Arrival-time sliding mean temperature, grouped by message key (falling
    back to the station id) or, with ``by="wsid"``, by the line's station id."""
    group = message_group() if by == "key" else F.col("wsid")
    return sliding_mean(readings, group, F.col("timestamp"), F.col("temperature"), window, slide)


def hourly_moving_average(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """Observation-time mean per station over the last ``window_hours`` hours,
    one row per station and hour; rows without a valid date-time are left out."""
    obs = observation_time(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    valid = readings.withColumn("_obs", obs).where(F.col("_obs").isNotNull())
    return sliding_mean(valid, F.col("wsid"), F.col("_obs"), F.col("temperature"),
                        window_hours * HOUR_US // 1_000_000, 3600)


def latest_moving_average(readings: DataFrame, window: str = "6 seconds",
                          slide: str = "2 seconds") -> DataFrame:
    """The newest moving-average row of every group.

    A group's last row is the window ending n-1 slides after its last
    reading, which holds that last slot alone; so it is computed from the
    last slot directly with two partial aggregates, without the full series.
    """
    slide_us, n = window_slots(window, slide)
    panes = grouped_mean(readings.select(message_group().alias("g"),
                                         slot_of(F.col("timestamp"), slide_us).alias("slot"),
                                         F.col("temperature").alias("v")), ["g", "slot"])
    last = panes.groupBy("g").agg(F.max_by(F.struct("slot", "mean", "readings"), F.col("slot")).alias("p"))
    return last.select(F.col("g").alias("wsid"),
                       slot_end(F.col("p.slot") + (n - 1), slide_us).alias("event_time"),
                       F.col("p.mean").alias("temperature_moving_avg"),
                       F.col("p.readings").alias("readings"))
