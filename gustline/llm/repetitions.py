"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is found by its Lyndon root, the least rotation of what it repeats.  In
one of two opposite orders of the words, the longest Lyndon word that begins
inside a run is its root, so the two arrays of longest Lyndon words name every
run; comparing the text with itself one root further on gives its extent.

The arrays come from the first phase of Baier's suffix sorter.  It groups the
suffixes by how they begin and, from the highest group down, joins each place
with the higher-sorted stretch that follows it; a place's beginning, when its
turn comes, is its longest Lyndon word.

Half of a run stands in it again, so only stretches covered by word sequences
of half the least length that occur twice in a document are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DONE = -1
ROWS_AT_ONCE = 256


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each place of a
    sequence, whose values are 0, 1, 2 and so on without a gap."""
    count = len(ranks)
    lengths, group = [1] * count, ranks + [DONE]
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members))) + [DONE]
    # Neighbours among the places whose group hasn't had its turn.
    left, right = list(range(-1, count)), list(range(1, count + 2))
    top = len(members) - 1
    while top >= 0:
        joined: dict[tuple[int, int], list[int]] = {}
        for place in members[top]:
            if group[place] != top:
                continue
            before, after, repeats = left[place], place, 0
            while group[after] == top:
                group[after] = DONE
                repeats += 1
                after = right[after]
            left[after] = before
            if before >= 0:
                right[before] = after
                lengths[before] += repeats * lengths[place]
                joined.setdefault((repeats, group[before]), []).append(before)
        # What goes on with more repeats of the higher stretch sorts higher.
        for (_, old), places in sorted(joined.items(), reverse=True):
            new, over = len(members), above[old]
            members.append(places)
            below.append(old)
            above.append(over)
            above[old] = new
            if over != DONE:
                below[over] = new
            for place in places:
                group[place] = new
        top = below[top]
    return lengths


def _shared(values: list[int], a: int, b: int) -> int:
    """How many values from places ``a`` and ``b`` > ``a`` on are equal."""
    start, size, growing = a, 1, True
    while size:
        if b + size <= len(values) and values[a:a + size] == values[b:b + size]:
            a, b = a + size, b + size
            size = size * 2 if growing else size // 2
        else:
            growing = False
            size //= 2
    return a - start


def runs_of(values: list, least: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of at least ``least`` values and
    two periods, by start and period."""
    known: dict = {}
    ranks = [known.setdefault(v, len(known)) for v in values]
    back, array, count = ranks[::-1], np.array(ranks + [-1], np.int64), len(ranks)
    found = set()
    for ordered in (ranks, [len(known) - 1 - r for r in ranks]):
        periods = np.array(lyndon_lengths(ordered), np.int64)
        places = np.arange(count)
        # A run goes on beyond its root, to the right or to the left.
        likely = array[places] == array[places + periods]
        likely[1:] |= array[places[1:] - 1] == array[places[1:] + periods[1:] - 1]
        reached: dict[int, int] = {}
        for place in np.flatnonzero(likely).tolist():
            period = int(periods[place])
            beyond = place + period
            if reached.get(period, 0) >= beyond:
                continue  # inside the run found last
            end = beyond + _shared(ranks, place, beyond)
            start = place - _shared(back, count - beyond, count - place)
            if end - start >= 2 * period:
                reached[period] = end
                if end - start >= least:
                    found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated_stretches(words: list[bytes], ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the stretches of joined documents, which end at
    ``ends``, that sequences of ``size`` words occurring twice in one cover."""
    places = len(words) - size + 1
    if places < 1:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    mixed = owner[:places].astype(np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) \
            + hashes[i:places + i]
    inside = np.flatnonzero(owner[:places] == owner[size - 1:])
    order = inside[np.argsort(mixed[inside])]
    same = mixed[order[1:]] == mixed[order[:-1]]
    change = np.zeros(len(words) + 1, np.int32)
    twice = np.union1d(order[1:][same], order[:-1][same])
    change[twice] += 1
    change[twice + size] -= 1
    covered = np.cumsum(change[:-1]) > 0
    edge = np.flatnonzero(covered & np.append(True, (owner[1:] != owner[:-1]) | ~covered[:-1]))
    last = np.flatnonzero(covered & np.append((owner[1:] != owner[:-1]) | ~covered[1:], True))
    return list(zip(edge.tolist(), (last + 1).tolist()))


def text_runs(texts: list[str | None], least: int) -> list[tuple[int, list[tuple], bytes]]:
    """For each text its number of words, its runs, and the words outside of
    repeats joined by one space."""
    split = [(t or "").encode().split() for t in texts]
    ends = np.cumsum([len(w) for w in split])
    joined = [w for words in split for w in words]
    runs: list[list[tuple]] = [[] for _ in texts]
    for start, end in _repeated_stretches(joined, ends, (least + 1) // 2):
        row = int(np.searchsorted(ends, start, side="right"))
        offset = start - (int(ends[row - 1]) if row else 0)
        runs[row] += [(offset + s, length, period)
                      for s, length, period in runs_of(joined[start:end], least)]
    results = []
    for words, own in zip(split, runs):
        count = len(words)
        if own:
            stays = np.ones(count, bool)
            for start, length, period in own:
                stays[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(stays).tolist()]
        results.append((count, own, b" ".join(words)))
    return results


def periodic_runs(docs: DataFrame, least_words: int = 12, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``runs`` (each with
    ``start``, ``length`` and ``period``, in words, by start and period) and
    ``kept_text``, the words that repeat nothing, joined by one space.

    A run has at least ``least_words`` words (2 or more) and two periods, and
    keeps its first period.  Words are runs of anything but ASCII white space.
    Null and empty texts have no words and no runs.  Rows are judged one by one,
    whatever their ids, and other columns are ignored.
    """
    if least_words < 2:
        raise ValueError("a run has at least two words")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def searched(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                counts, runs, kept = zip(*text_runs(part.column(1).to_pylist(), least_words))
                rows = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(rows, pa.list_(run)),
                     pa.array([k.decode() for k in kept], pa.string())],
                    ["id", "n_words", "runs", "kept_text"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        searched, f"id {id_type}, n_words long, "
                  "runs array<struct<start: long, length: long, period: long>>, kept_text string"
    ).withColumnRenamed("id", id_col)
