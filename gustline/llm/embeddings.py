"""Near-duplicate embeddings: every pair within a label of high cosine.

Vectors are compared tile by tile along their principal axes, the strongest
first.  What the axes not yet used can add to a product is at most the product
of the two vectors' lengths along them; a pair is given up as soon as even that
cannot bring its cosine to the threshold.  The few pairs left are decided by
the whole vectors, so the axes never change a result.

A large label is cut into parts, and each task compares one part with another.
A task reports how many links each vector has there and one vector that its
links reach, not the links themselves, so a dense group costs a row for each
vector.  Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.tables import written
from gustline.sources.tables import read_table

PART_ROWS = 4096
TILE_ROWS = 512
AXES = (16, 32, 64)
SLACK = 1e-9


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Usable vectors of one length, each scaled to length 1."""
    vectors = np.array(column.flatten(), np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> np.ndarray | None:
    """The strongest axes, as columns, of the most common length of vector in
    column ``vector``; None without vectors.  They are taken about the origin,
    as products are, so each vector counts with its opposite."""
    size = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    if size is None:
        return None

    def with_opposites(batches):
        for batch in batches:
            units = unit_vectors(batch.column(0))
            both = pa.array(np.concatenate([units, -units]).ravel())
            ends = pa.array(np.arange(0, len(both) + 1, units.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, both)], ["unit"])

    units = (vectors.where(F.size("vector") == size["size"]).select("vector")
             .mapInArrow(with_opposites, "unit array<double>"))
    model = PCA(k=min(size["size"], AXES[-1]), inputCol="v", outputCol="p").fit(
        units.select(array_to_vector("unit").alias("v")))
    return model.pc.toArray()


class Part:
    """Unit vectors, their places along the axes, and their lengths beyond
    the first 16, 32 and 64 of these."""

    def __init__(self, rows: pa.Table, axes: np.ndarray):
        self.units = unit_vectors(rows["vector"].combine_chunks())
        # Vectors of another length than most keep their own axes.
        self.along = (self.units @ axes if len(axes) == self.units.shape[1]
                      else self.units[:, :AXES[-1]])
        used = [np.square(self.along[:, :end]).sum(1) for end in AXES]
        self.beyond = [np.sqrt(np.maximum(0, 1 - u)) for u in used]
        self.copies = rows["n"].to_numpy()


def tile_links(a: Part, b: Part, rows: slice, columns: slice,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a row of ``a`` and a row of ``b`` within a tile whose
    cosine is at least ``threshold``."""
    least = threshold - SLACK
    first = slice(0, AXES[0])
    reached = a.along[rows, first] @ b.along[columns, first].T
    i, j = np.nonzero(reached + np.outer(a.beyond[0][rows], b.beyond[0][columns]) >= least)
    if len(i) * 8 > reached.size:
        i, j = np.nonzero(a.units[rows] @ b.units[columns].T >= threshold)
        return i + rows.start, j + columns.start
    reached, i, j = reached[i, j], i + rows.start, j + columns.start
    for step in range(1, len(AXES)):
        more = slice(AXES[step - 1], AXES[step])
        reached = reached + np.einsum("ij,ij->i", a.along[i, more], b.along[j, more])
        able = reached + a.beyond[step][i] * b.beyond[step][j] >= least
        reached, i, j = reached[able], i[able], j[able]
    linked = np.einsum("ij,ij->i", a.units[i], b.units[j]) >= threshold
    return i[linked], j[linked]


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after linking each of ``a`` with its partner in ``b``."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return roots
        np.minimum.at(roots, high[apart], low[apart])
        while (roots != roots[roots]).any():
            roots = roots[roots]


def _compared(pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """The linked vectors of two parts (or of one with itself)."""
    part = pair["part"].to_numpy()
    order = np.argsort(part, kind="stable")
    pair, split = pair.take(pa.array(order)), int((part == pair["one"][0].as_py()).sum())
    one = Part(pair.slice(0, split), axes) if split else None
    same = pair["one"][0].as_py() == pair["other"][0].as_py()
    other = one if same else Part(pair.slice(split), axes) if split < len(pair) else None
    links, roots, shift = np.zeros(len(pair), np.int64), np.arange(len(pair)), 0 if same else split
    if one is not None and other is not None:
        for top in range(0, len(one.units), TILE_ROWS):
            for at in range(top if same else 0, len(other.units), TILE_ROWS):
                i, j = tile_links(one, other, slice(top, top + TILE_ROWS), slice(at, at + TILE_ROWS),
                                  threshold)
                if same:
                    i, j = i[i < j], j[i < j]
                np.add.at(links, i, other.copies[j])
                np.add.at(links, j + shift, one.copies[i])
                roots = _unite(roots, i, j + shift)
    linked = np.flatnonzero(links)
    return pa.table({"node": pair["node"].take(pa.array(linked)), "links": links[linked],
                     "reached": pair["node"].take(pa.array(roots[linked]))})


def near_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: its id; ``n_links``, how many other rows
    of the same group have a cosine of at least ``threshold`` (above 0) with it;
    ``component_id``, the smallest id that links reach from it, its own
    included; and ``kept``, whether that is its own id.

    Rows link with nothing if their group or vector is null, or if the vector
    is empty, all zero or holds a null, NaN or infinity; nor do vectors of
    different length.  Equal vectors always link.  Null ids name a component
    only if all ids in it are null.  Rows are told apart by group and vector,
    so ids may repeat; other columns are ignored.
    """
    vector, group = F.col(vector_col), F.col(group_col)
    name = F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(i), group, vector)), 16, "0") for i in (0, 1)])
    rows = vectors.select(F.col(id_col).alias("id"), F.when(
        group.isNotNull() & _usable(vector), name).alias("node"), group.alias("group"),
        vector.alias("vector"))
    nodes = written(rows.where("node is not null").groupBy("node").agg(
        F.any_value("group").alias("group"), F.any_value("vector").alias("vector"),
        F.count("*").alias("n"), F.min("id").alias("least_id")), "vectors")
    axes = principal_axes(nodes)

    sized = nodes.withColumn("size", F.size("vector"))
    parts = sized.groupBy("group", "size").agg(
        F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    part, partner = F.col("part"), F.col("partner")
    dealt = (sized.join(parts, ["group", "size"])
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("group", "size", F.least(part, partner).alias("one"),
                     F.greatest(part, partner).alias("other"), "part", "node", "vector", "n"))
    found = written(dealt.groupBy("group", "size", "one", "other").applyInArrow(
        lambda pair: _compared(pair, axes, threshold), "node string, links long, reached string"),
        "linked-vectors")

    reached = connected_components(found.where("node != reached").select("node", "reached"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.select("node", "n", "least_id").join(links, "node", "left")
             .join(reached, "node", "left")
             .select("node", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     "least_id", F.coalesce("component", "node").alias("component")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = named.join(least, "component").select("node", "n_links", "component_id")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of the embeddings table, within each label."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
