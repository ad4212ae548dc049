"""Typed ingest of wire lines: readings, rejects and their counts.

``annotate_lines`` splits each line once and converts every field in one
projection; readings and rejects are two filters of that annotation, so the
two always partition the input.  A bad line never fails the job: it gets a
reason and the first failing field instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.wire import (BLANK_PATTERN, INT_SYNTAX, SHORT_INT_SYNTAX,
                                     STANDARD_LAYOUT, WireLayout, field_at, split_fields,
                                     strict_double, strict_int)
from gustline.schemas import MESSAGE_ID, READING_COLUMNS

_PARTS = "_wire_parts"


def annotate_lines(df: DataFrame, text_col: str = "value",
                   layout: WireLayout = STANDARD_LAYOUT,
                   default_six_hour: bool = False) -> DataFrame:
    """Add the fifteen reading columns plus ``reason`` and ``field``.

    ``reason`` is null for a valid line, else ``null_value``,
    ``too_few_fields`` or ``bad_number`` (checked in that order); ``field`` is
    the lowest failing position for ``bad_number``.  With
    ``default_six_hour`` an empty, blank or missing six-hour precipitation
    field reads as 0.0, so one field fewer is enough.

    Validity is one whole-line pattern match (ints of up to nine digits
    always fit); only lines that fail it, or carry longer ints, take the
    field-by-field path.  Field values of a valid line are plain casts, which
    accept exactly what the patterns admit.
    """
    text = F.col(text_col)
    parts = F.col(_PARTS)
    converted: dict[str, Column] = {}
    for name, pos in layout.text.items():
        converted[name] = field_at(parts, pos)
    for name, pos in layout.ints.items():
        converted[name] = field_at(parts, pos).try_cast("int")
    for name, pos in layout.doubles.items():
        raw = field_at(parts, pos)
        if default_six_hour and name == "six_hour_precip":
            converted[name] = (F.when(raw.isNull() | raw.rlike(BLANK_PATTERN), F.lit(0.0))
                               .otherwise(raw.try_cast("double")))
        else:
            converted[name] = raw.try_cast("double")
    converted["date"] = F.concat_ws("-", *[field_at(parts, i) for i in layout.date_fields])
    min_fields = layout.min_fields - 1 if default_six_hour else layout.min_fields

    fast = text.rlike(layout.line_pattern(SHORT_INT_SYNTAX, default_six_hour))
    full = text.rlike(layout.line_pattern(INT_SYNTAX, default_six_hour))
    ints_fit = F.lit(True)
    for pos in layout.ints.values():
        ints_fit = ints_fit & field_at(parts, pos).try_cast("int").isNotNull()
    valid = fast | (full & ints_fit)

    # The first failing field, by the field rules; evaluated for bad lines only.
    checks = []
    for pos in layout.converted_positions():
        raw = field_at(parts, pos)
        if pos in layout.ints.values():
            bad = strict_int(raw).isNull()
        elif default_six_hour and pos == layout.doubles.get("six_hour_precip"):
            bad = raw.isNotNull() & ~raw.rlike(BLANK_PATTERN) & strict_double(raw).isNull()
        else:
            bad = strict_double(raw).isNull()
        checks.append(F.when(bad, F.lit(pos)))
    first_bad = F.coalesce(*checks)

    split = df.withColumn(_PARTS, split_fields(text))
    reason = (F.when(text.isNull(), F.lit("null_value"))
              .when(valid, F.lit(None).cast("string"))
              .when(F.size(parts) < min_fields, F.lit("too_few_fields"))
              .otherwise(F.lit("bad_number")))
    return split.select(
        *df.columns,
        *[converted[c].alias(c) for c in READING_COLUMNS],
        reason.alias("reason"),
        F.when(reason == "bad_number", first_bad).cast("int").alias("field"),
    )


def parse_readings(messages: DataFrame, layout: WireLayout = STANDARD_LAYOUT,
                   default_six_hour: bool = False,
                   carry: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """One typed reading per valid message, repeats included.

    Output: topic, partition, offset, key, the reading columns, and the
    ``carry`` columns of the message (its timestamp by default).
    """
    annotated = annotate_lines(messages, "value", layout, default_six_hour)
    return (annotated.where(F.col("reason").isNull())
            .select(*MESSAGE_ID, "key", *READING_COLUMNS, *carry))


def parse_rejects(messages: DataFrame, layout: WireLayout = STANDARD_LAYOUT) -> DataFrame:
    """Every message that is not a valid reading, with its first failure."""
    annotated = annotate_lines(messages, "value", layout)
    return (annotated.where(F.col("reason").isNotNull())
            .select(*MESSAGE_ID, "key", "value", "reason", "field", "timestamp"))


def ingest_counts(messages: DataFrame, layout: WireLayout = STANDARD_LAYOUT) -> DataFrame:
    """Consumed, valid and rejected messages, keys and null keys per topic."""
    annotated = annotate_lines(messages.select("topic", "key", "value"), "value", layout)
    return (annotated.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count_distinct("key").alias("keys"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
    ))


def reject_reasons(rejects: DataFrame) -> DataFrame:
    """Quarantined messages grouped by topic, reason and failing field."""
    return rejects.groupBy("topic", "reason", "field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("key").alias("keys"),
        F.min("timestamp").alias("first_offset_time"),
    )
