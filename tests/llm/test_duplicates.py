"""Exact copies, near copies, components and repeated passages against
brute-force versions on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from gustline.llm import components, exact, passages, simhash
from tests.llm.texts import no_documents, odd_documents, odd_texts, prose


def _expected_copies(rows):
    bare = {i: re.sub(r"[\x20\x09-\x0d]", "", t or "") for i, t in rows}
    groups = {}
    for i, t in rows:
        groups.setdefault(bare[i], []).append((-len(t or ""), i))
    return {i: (min(g := groups[bare[i]])[1], len(g), min(g)[1] == i,
                hashlib.sha256(bare[i].encode()).hexdigest()) for i, _ in rows}


def test_exact_groups_equal_brute_force(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r[0]: tuple(r[1:]) for r in exact.exact_groups(docs).collect()}
    assert got == _expected_copies(rows)
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, v in got.items() if v[2])


def test_exact_groups_survive_shared_identifiers(spark):
    """With an identifier that says only how long a chunk is, unlike chunks
    share identifiers all the time."""
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = exact.exact_groups(docs, identifier=lambda c: F.length(c).cast("long"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected_copies(rows)


def _brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute_components(nodes, linked):
    least = {n: n for n in nodes}
    while True:
        moved = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], moved = least[b], True
        if not moved:
            return least


def test_near_groups_equal_brute_force(spark):
    texts = odd_texts(plain=20)
    random_ = random.Random(2)
    words = prose(random_, 400).split()
    for _ in range(25):  # near copies: one or two words changed
        changed = list(words)
        for _ in range(random_.randint(1, 2)):
            changed[random_.randrange(400)] = "changed"
        texts.append(" ".join(changed))
    docs = odd_documents(spark, texts)
    prints = {r.doc_id: _brute_fingerprint(r.text) for r in docs.collect()}
    least = _brute_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{p:016x}", least[i]) for i, p in prints.items()}
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == sorted(
        set(least.values()))


def test_linked_fingerprints_lose_no_link(spark):
    random_ = random.Random(3)
    values = set()
    for _ in range(30):
        centre = random_.getrandbits(64)
        values.add(centre)
        for _ in range(12):
            near = centre
            for bit in random_.sample(range(64), random_.randint(1, 6)):
                near ^= 1 << bit
            values.add(near)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    for most in (1, 3, 4, 7):
        expected = {(a, b) for a in signed for b in signed if a < b
                    and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
        got = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"),
                                          most)
        assert {(min(p), max(p)) for p in got.collect()} == expected


def test_connected_components_of_chains_stars_and_rings(spark):
    random_ = random.Random(4)
    names = random_.sample(range(1000), 120)
    links = (list(zip(names[:40], names[1:40])) + [(names[40], n) for n in names[41:80]]
             + list(zip(names[80:], names[81:] + names[80:81])))
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {n: min(part) for part in (names[:40], names[40:80], names[80:]) for n in part}
    assert {r.node: r.component for r in got.collect()} == expected
    assert got.count() == len(expected)


def _brute_passages(rows, size):
    seen, result = set(), {}
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for s in range(len(words) - size + 1):
            window = tuple(words[s:s + size])
            if window in seen:
                gone.update(range(s, s + size))
            seen.add(window)
        result[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return result


def test_repeated_passages_equal_brute_force(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for size, block_bytes in ((20, 5000), (20, 1 << 30), (8, 3000)):
        got = passages.without_repeated_passages(docs, size, block_bytes=block_bytes)
        assert {r[0]: tuple(r[1:]) for r in got.collect()} == _brute_passages(rows, size)


def test_one_row_stays_of_each_text_under_null_and_repeated_ids(spark):
    random_ = random.Random(9)
    texts = [prose(random_, 80) for _ in range(30)]
    ids = [None] * 10 + [7] * 10 + list(range(10))
    rows = list(zip(ids, texts))
    # Copies under the same id, another id and none.
    rows += [(None, texts[0]), (7, texts[10]), (99, texts[20]), (None, texts[21]), (5, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = sorted([(5 if t == texts[1] else i, t) for i, t in zip(ids, texts)], key=str)
    for kept in (exact.without_copies(docs), simhash.one_of_each_group(docs)):
        assert sorted(map(tuple, kept.collect()), key=str) == expected


def test_no_documents_give_no_rows(spark):
    docs = no_documents(spark)
    assert exact.exact_groups(docs).count() == 0
    assert exact.without_copies(docs).count() == 0
    assert simhash.near_groups(docs).count() == 0
    assert passages.without_repeated_passages(docs).count() == 0
