"""1-based positions in a total order without gathering rows in one task.

Rows are range-partitioned on the order and sorted within each partition;
``monotonically_increasing_id`` then holds the partition id in its upper
bits and the row's index within the partition in its lower 33 bits.  The
numbered rows are checkpointed so that every later use sees the same
numbering, and each partition's offset is the number of rows in the
partitions before it: one small count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.session import work_root

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based int column ``name`` following ``order``."""
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = (ranged.withColumn("_row_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_id"), 33)
    counts = numbered.groupBy(part.alias("_part")).count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["count"]
    if not offsets:
        return numbered.drop("_row_id").withColumn(name, F.lit(None).cast("int"))
    offset_map = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv])
    position = F.element_at(offset_map, part) + F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return numbered.withColumn(name, position.cast("int")).drop("_row_id")
