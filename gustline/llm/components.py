"""Connected components of a graph too large for one machine.

Large-star and small-star steps in turn link every node to smaller
neighbours until each component is a star around its smallest node.  A step
aggregates each node's smallest neighbour before the shuffle and joins it
back, so a hub's links spread over tasks; each round's links are written to
the shared folder, which keeps lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links`` (two columns of one
    type, no nulls); a component is named by its smallest node."""
    a, b = links.columns
    links = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
                    .where("node > parent").distinct(), "links")
    state = None
    while True:
        links = written(_small_star(_large_star(links)), "links")
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("parent", "component").unionByName(
                links.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
                .distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("parent").alias("node"),
                                          F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.min("parent").alias("least"))
    return (both.where("parent > node").join(least, "node")
            .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = links.join(least, "node").where("parent > least").select(
        F.col("parent").alias("node"), F.col("least").alias("parent"))
    return moved.unionByName(least.withColumnRenamed("least", "parent")).distinct()
