"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes each bit from the majority of its
shingles' hashes.  Fingerprints within ``max_bits`` bits are linked, and
linked documents form a group.

Candidates come from pigeonring filtering.  The bits are cut into
``max_bits + 1`` segments on a ring.  If two fingerprints differ in at most
``max_bits`` bits, then from some segment on, every chain of l segments differs
in at most l * max_bits / (max_bits + 1) bits: none in the first segment, one
in the first two, and so on round the ring.  The first two segments are the
join key, with the one allowed difference spelled out; the longer chains and
the full distance are checked on the joined pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.tables import documents, one_row_each, row_name, written

BITS = 64


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text with fewer words than a shingle is one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    join, digest = b" ".join, xxhash.xxh64_intdigest
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, shingles, 1 << 16):
        hashes = np.array([digest(join(words[i:i + shingle_words]), 42)
                           for i in range(start, min(shingles, start + (1 << 16)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > shingles, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(id, bits)`` for each row of ``docs``."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def hashed(batches):
        for batch in batches:
            bits = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())],
                                             ["id", "bits"])

    return source.mapInArrow(hashed, f"id {source.schema['id'].dataType.simpleString()}, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _segments(count: int) -> list[list[int]]:
    """The bit positions of each segment."""
    return [list(map(int, part)) for part in np.array_split(np.arange(BITS), count)]


def _differences(a: str, b: str, positions: list[int]) -> Column:
    mask = F.lit(_signed(sum(1 << p for p in positions))).cast("long")
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(mask))


def linked_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """``(a, b)``: pairs among the distinct values of column ``bits`` that
    differ in 1 to ``max_bits`` bits; a pair may come more than once."""
    if max_bits < 1:
        return distinct.select(F.col("bits").alias("a"), F.col("bits").alias("b")).where("false")
    count = max_bits + 1
    segments = _segments(count)
    exact, probes = [], []
    for ring in range(count):
        second = segments[(ring + 1) % count]
        key = F.col("bits").bitwiseAND(F.lit(_signed(
            sum(1 << p for p in segments[ring] + second))).cast("long"))
        exact.append(F.struct(F.lit(ring).alias("ring"), key.alias("key")))
        # Two keys that differ in one bit differ in parity, so only even ones
        # need to spell out their neighbours, which are odd.
        even = F.bit_count(key) % 2 == 0
        probes.append(F.struct(F.lit(ring).alias("ring"), F.when(
            even, F.array(key, *[key.bitwiseXOR(F.lit(_signed(1 << p)).cast("long"))
                                 for p in second])).otherwise(F.array(key)).alias("keys")))
    index = distinct.select(F.col("bits").alias("a"), F.explode(F.array(*exact)).alias("at")
                            ).select("a", "at.ring", "at.key")
    probe = (distinct.select(F.col("bits").alias("b"), F.explode(F.array(*probes)).alias("at"))
             .select("b", "at.ring", F.posexplode("at.keys").alias("change", "key")))
    chains = F.lit(False)
    for ring in range(count):
        held = F.col("ring") == ring
        for length in range(3, count + 1):
            chain = [p for s in range(length) for p in segments[(ring + s) % count]]
            held = held & (_differences("a", "b", chain) <= length * max_bits // count)
        chains = chains | held
    # Both sides are many times the table they come from, whose size would
    # otherwise have the planner broadcast one.
    return (index.join(probe.hint("merge"), ["ring", "key"])
            .where(((F.col("change") > 0) | (F.col("a") < F.col("b"))) & chains
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that links reach from it.

    Copies share a fingerprint and are one node of the graph, so a large group
    of them costs one row.  Null and empty texts have fingerprint zero and are
    linked like any other.  Null ids never name a group unless all ids in it
    are null.  Other columns are ignored.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = written(prints.groupBy("bits").agg(F.min("id").alias("least_id")), "distinct-prints")
    labels = connected_components(linked_fingerprints(nodes, max_bits))
    nodes = nodes.join(labels, nodes.bits == labels.node, "left").select(
        "bits", "least_id", F.coalesce("component", "bits").alias("component"))
    named = nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = nodes.join(named, "component").select("bits", "component_id")
    return prints.join(classes, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the
    smallest id, null last, and under one id the text with the smallest hash."""
    named = docs.select(row_name(id_col, text_col).alias("name"), F.col(text_col))
    kept = near_groups(named, "name", text_col).where("name = component_id")
    return one_row_each(docs, kept, id_col, text_col)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, 4 bits apart."""
    return near_groups(documents(spark, base_dir))
