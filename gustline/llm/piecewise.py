"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last 8 bytes decides where pieces end, so an edit
changes only the pieces it touches.  Each piece gives one character.  The
average piece length (the block size, a power of two) is the largest that
still gives 32 pieces.  A fingerprint reads ``size:pieces:pieces at twice the
size``, so texts whose block sizes differ by a factor of two can be compared.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
SMALLEST, FEWEST, MOST = 4, 32, 64
STEP = 1 << 24


def _triggers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places where a piece of ``SMALLEST`` ends, and the largest block
    size, as a power of two, at which it still does."""
    places, powers = [], []
    for start in range(0, len(data), STEP):
        # Bytes before the text count as zero.
        before = data[max(0, start - 7):start]
        part = np.concatenate([np.zeros(7 - len(before), np.uint8), before,
                               data[start:start + STEP]]).astype(np.uint32)
        for shift, factor in ((1, 0x01000193), (2, 0x6C078965), (4, 0x9E3779B1)):
            part = part[shift:] + part[:-shift] * np.uint32(factor)
        part = (part ^ (part >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        part ^= part >> np.uint32(13)
        at = np.flatnonzero((part & np.uint32(SMALLEST - 1)) == SMALLEST - 1)
        ones = part[at].astype(np.uint64)
        lowest_zero = ~ones & (ones + np.uint64(1))
        places.append(at + start + 1)
        powers.append(np.log2(lowest_zero.astype(np.float64)).astype(np.int64))
    return (np.concatenate([*places, np.empty(0, np.int64)]),
            np.concatenate([*powers, np.empty(0, np.int64)]))


def _signature(data: memoryview, ends: np.ndarray) -> str:
    """One letter for each of the first ``MOST`` pieces, and at most as many more
    for the rest, where as many neighbours are joined as some power of two."""
    rest = ends[MOST:]
    joined = 1 << (max(0, len(rest) - 1) // MOST).bit_length()
    cuts = [0, *ends[:MOST].tolist(), *rest[joined - 1::joined].tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    sums = [crc32(data[a:b]) & 63 for a, b in zip(cuts, cuts[1:])]
    return LETTERS[sums].tobytes().decode() if sums else ""


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text; null counts as empty."""
    data = (text or "").encode()
    places, powers = _triggers(np.frombuffer(data, np.uint8))
    power = SMALLEST.bit_length() - 1
    enough = np.flatnonzero(np.cumsum(np.bincount(powers, minlength=power + 1)[::-1])[::-1]
                            >= FEWEST)
    power = max(power, int(enough[-1]) if len(enough) else 0)
    view = memoryview(data)
    return (f"{1 << power}:{_signature(view, places[powers >= power])}:"
            f"{_signature(view, places[powers > power])}")


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with each text column of ``columns`` replaced by its
    fingerprint, under the name that ``columns`` gives.  Null texts count as
    empty; other columns stay as they are."""
    texts = docs.select(*[F.col(c).cast("string").alias(columns[c]) if c in columns else F.col(c)
                          for c in docs.columns])
    hashed = [i for i, c in enumerate(docs.columns) if c in columns]

    def printed(batches):
        for batch in batches:
            arrays = list(batch.columns)
            for i in hashed:
                arrays[i] = pa.array([fingerprint(t.as_py()) for t in arrays[i]], pa.string())
            yield pa.RecordBatch.from_arrays(arrays, batch.schema.names)

    return texts.mapInArrow(printed, texts.schema)


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1: one less the edit
    distance over the longer one's pieces, at the best block size both have."""
    left, right = F.split(a, ":"), F.split(b, ":")
    size_a, size_b = left[0].cast("long"), right[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer == 0, 0.0).otherwise(1 - F.levenshtein(x, y) / longer)

    return (F.when(F.col(a) == F.col(b), 1.0)
            .when(size_a == size_b, F.greatest(alike(left[1], right[1]), alike(left[2], right[2])))
            .when(size_a == size_b * 2, alike(left[1], right[2]))
            .when(size_a * 2 == size_b, alike(left[2], right[1]))
            .otherwise(0.0))
