"""Near-duplicate embeddings against the cosine of every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gustline.llm import embeddings
from gustline.llm.embeddings import near_duplicate_embeddings, near_vectors
from gustline.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<double>, label int, node string, n int, size int"


def all_pairs(rows, threshold):
    """{id: (links, component)} of (id, vector, label) rows by comparing all."""
    def usable(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    units = [np.array(v) / np.abs(v).max() if usable(v) else None for _, v, _ in rows]
    units = [u if u is None else u / np.linalg.norm(u) for u in units]
    links = {i: [j for j in range(len(rows)) if j != i and units[i] is not None
                 and units[j] is not None and rows[i][2] is not None and rows[i][2] == rows[j][2]
                 and len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold]
             for i in range(len(rows))}
    found = {}
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        found[rows[i][0]] = (len(links[i]), min(rows[j][0] for j in seen))
    return found


def results(df):
    rows = df.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


@pytest.mark.parametrize("part_rows, tile_rows", [(4096, 512), (40, 16)])
def test_links_equal_comparing_all_pairs(spark, monkeypatch, part_rows, tile_rows):
    monkeypatch.setattr(embeddings, "PART_ROWS", part_rows)
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile_rows)
    random_ = np.random.default_rng(part_rows)
    vectors = list(random_.normal(size=(150, 80)) + 0.5)
    # Chains of ever further copies, a dense group, and copies at other lengths.
    for i in range(60):
        vectors.append(vectors[-1] + random_.normal(size=80) * 0.35 if i % 10
                       else vectors[i] + random_.normal(size=80) * 0.1)
    vectors += [vectors[3] + random_.normal(size=80) * 0.05 for _ in range(70)]
    vectors += [vectors[5], vectors[5], vectors[5] * 2, vectors[6] * 1e200, vectors[7] * 1e-200]
    rows = [(i * 2 + 5, v.tolist(), i % 2 if i < 150 else 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan")] * 80, [float("inf")] * 80,
           [3.0], [4.0], [-4.0], [1.0, 1.0], [1.0, 1.1], vectors[3].tolist()]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(2000 + i, vectors[3].tolist(), None) for i in range(2)]
    df = spark.createDataFrame([(*row, "x", 7, 1) for row in rows], SCHEMA).repartition(3)
    for threshold in (0.93, 0.6):
        assert results(near_vectors(df, threshold)) == all_pairs(rows, threshold)


def test_embeddings_table(spark, small_dir):
    rows = [(r.vec_id, r.embedding, r.label)
            for r in read_table(spark, small_dir, "embeddings").collect()]
    assert results(near_duplicate_embeddings(spark, small_dir)) == all_pairs(rows, 0.93)


def test_repeated_and_null_ids(spark):
    rows = [(None, [1.0, 0.0], 1), (None, [1.0, 0.1], 1), (4, [0.0, 1.0], 1), (4, [-1.0, 0.0], 1),
            (9, [0.1, 1.0], 1)]
    got = near_vectors(spark.createDataFrame([(*r, "x", 7, 1) for r in rows], SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 1, None, True), (None, 1, None, True), (4, 1, 4, True), (4, 0, 4, True),
         (9, 1, 4, False)], key=str)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
