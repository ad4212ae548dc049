"""Repeated passages, removed wherever they do not stand first.

A window of ``window`` words is a repeat if the same words also start earlier:
in a document with a smaller id, or earlier in the same one.  Repeats are found
level by level: windows repeated at a quarter of the length alone are extended
to half of it, and those to the whole.  A window is known at a level by the
least hash among the shorter windows inside it, which its copies share, so a
level looks at a fraction of the places.

Documents are dealt into blocks of bounded size by a hash of their id.  A
block reports each hash once, with its count, so that a passage found in very
many documents costs one row per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.tables import documents

BLOCK_BYTES = 8 << 20


def _combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(words: list[bytes], size: int, shortest: int) -> np.ndarray:
    """The hash of every window of ``size`` words; ``size`` is ``shortest``
    doubled some times, and each doubling joins two neighbouring windows."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    first = hashes[:max(0, len(words) - shortest + 1)]
    for i in range(1, shortest):
        first = _combined(first, hashes[i:i + len(first)])
    while shortest < size:
        first = _combined(first[:max(0, len(first) - shortest)], first[shortest:])
        shortest *= 2
    return first


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:])


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``ordered`` holds."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.searchsorted(ordered, values).clip(max=len(ordered) - 1)] == values


def _hashes(table: pa.Table) -> np.ndarray:
    return np.sort(table["hash"].to_numpy().view(np.uint64))


def _ordered(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table, sort_keys=[("id", "ascending"),
                                                        ("text", "ascending")]))


def _split(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or "").encode().split()


def _reported(block: pa.Table, survivors: np.ndarray | None, size: int, window: int,
              shortest: int) -> pa.Table:
    """The hashes of ``size`` words that stand for the block's windows, of those
    windows whose hash at half the size is among the sorted ``survivors``."""
    block = _ordered(block)
    found, owners = [], []
    for row, text in enumerate(block["text"]):
        words = _split(text)
        if len(words) < window:
            continue
        hashes = window_hashes(words, size, shortest)
        width = window - size + 1
        least = _sliding(np.minimum, hashes, width)
        if survivors is not None:
            half = _sliding(np.minimum, window_hashes(words, size // 2, shortest),
                            window - size // 2 + 1)
            least = np.where(_among(half, survivors), least, np.uint64(0))
        pad = np.zeros(width - 1, np.uint64)
        standing = _sliding(np.maximum, np.concatenate([pad, least, pad]), width) == hashes
        found.append(hashes[standing])
        owners.append(np.full(len(found[-1]), row))
    hashes = np.concatenate(found) if found else np.empty(0, np.uint64)
    unique, at, counts = np.unique(hashes, return_index=True, return_counts=True)
    firsts = block["id"].take(pa.array(np.concatenate(owners)[at] if found else at, pa.int64()))
    number = block["block"][0].as_py()
    return pa.table({"block": pa.array(np.full(len(unique), number), pa.int32()),
                     "hash": unique.view(np.int64), "n": counts.astype(np.int32),
                     "first_id": firsts})


def _without_repeats(block: pa.Table, earlier: np.ndarray, window: int, shortest: int) -> pa.Table:
    """The block's documents without the words of windows that start earlier
    in the block, or whose hash is among the sorted ``earlier``."""
    block = _ordered(block)
    texts = [_split(text) for text in block["text"]]
    hashes = [window_hashes(words, window, shortest) for words in texts]
    joined = np.concatenate([*hashes, np.empty(0, np.uint64)])
    repeated = np.ones(len(joined), bool)
    repeated[np.unique(joined, return_index=True)[1]] = False
    repeated |= _among(joined, earlier)
    kept, counts, at = [], [], 0
    for words, own in zip(texts, hashes):
        # +1 where a repeated window starts, -1 after its last word.
        change = np.zeros(len(words) + 1, np.int32)
        change[:len(own)] += repeated[at:at + len(own)]
        change[window:window + len(own)] -= repeated[at:at + len(own)]
        at += len(own)
        stays = np.cumsum(change[:-1]) == 0
        counts.append(len(words) - int(stays.sum()))
        kept.append(b" ".join([w for w, stay in zip(words, stays) if stay] if counts[-1] else words)
                    .decode())
    return pa.table({"id": block["id"], "n_words": pa.array([len(w) for w in texts], pa.int64()),
                     "n_removed": pa.array(counts, pa.int64()),
                     "kept_text": pa.array(kept, pa.string())})


def without_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                              text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and
    ``kept_text``, the words that stay, joined by one space.

    Words are runs of anything but ASCII white space; ``window`` is a multiple
    of 4.  Texts shorter than a window stay whole, null texts have no words,
    and a null id comes after all others.  Rows that share an id are ordered
    by their text.  Other columns are ignored.
    """
    if window < 4 or window % 4:
        raise ValueError("window must be a multiple of 4")
    shortest = window // 4
    text = F.col(text_col).cast("string")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = docs.select(F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"),
                        F.col(id_col).alias("id"), text.alias("text"))
    id_type = dealt.schema["id"].dataType.simpleString()
    reported = f"block int, hash long, n int, first_id {id_type}"
    everywhere = Window.partitionBy("hash")  # at most one row per block

    def first_level(block: pa.Table) -> pa.Table:
        return _reported(block, None, shortest, window, shortest)

    def next_level(level: int):
        def extended(block: pa.Table, survivors: pa.Table) -> pa.Table:
            return _reported(block, _hashes(survivors), level, window,
                             shortest)
        return extended

    found = dealt.groupBy("block").applyInArrow(first_level, reported)
    for level in (window // 2, window):
        survivors = (found.withColumn("all", F.sum("n").over(everywhere)).where("all > 1")
                     .select("block", "hash"))
        found = dealt.groupBy("block").cogroup(survivors.groupBy("block")).applyInArrow(
            next_level(level), reported)
    earlier = (found.withColumn("least_id", F.min("first_id").over(everywhere))
               .where("first_id > least_id or (first_id is null and least_id is not null)")
               .select("block", "hash"))

    def cleaned(block: pa.Table, seen: pa.Table) -> pa.Table:
        return _without_repeats(block, _hashes(seen), window, shortest)

    return dealt.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(
        cleaned, f"id {id_type}, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words,
    and a digest of the rest."""
    return without_repeated_passages(documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
