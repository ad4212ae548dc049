"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from gustline.llm.collocations import collocations, document_collocations
from gustline.llm.tables import documents
from tests.llm.texts import no_documents, odd_documents, prose

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted(rows, least, most):
    """(lang, text) rows: the ranked phrases, from the counts of all n-grams."""
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]", piece) if w]
            total[lang] += len(words)
            for at in range(len(words)):
                for end in range(at + 1, min(at + 4, len(words)) + 1):
                    f[lang, tuple(words[at:end])] += 1
    candidates = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= least}
    inside = {(lang, w[i:i + k]) for (lang, w), a in candidates.items() for k in range(2, len(w))
              for i in range(len(w) - k + 1) if 100 * a >= 80 * f[lang, w[i:i + k]]}
    scored = []
    for (lang, w), a in candidates.items():
        if (lang, w) not in inside:
            sides = [(f[lang, w[:k]], f[lang, w[k:]]) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y)
                                        for k, (x, y) in enumerate(sides))
            scored.append((lang, -score, -a, " ".join(w).encode(), left, right))
    ranks, rows_out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= most:
            rows_out.append((lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(rows_out)


def test_phrases_equal_counts_of_all_ngrams(spark):
    random_ = random.Random(3)
    texts = [prose(random_, 200) for _ in range(30)] + [
        "New York, new york. NEW\tYORK  city! in new\nyork; new york city hall\r" * 9,
        "a a a a a a a a" * 20, "É é é É.é é", "one two three four five six " * 8]
    for docs in (odd_documents(spark), odd_documents(spark, texts)):
        rows = [(r.lang, r.text) for r in docs.collect()]
        for least, most in ((5, 2000), (3, 7)):
            got = collocations(docs, least, most=most).select(COLUMNS).collect()
            assert got and sorted(map(tuple, got)) == counted(rows, least, most)


def test_documents_table(spark, small_dir):
    rows = [(r.lang, r.text) for r in documents(spark, small_dir).collect()]
    got = document_collocations(spark, small_dir)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == counted(rows, 30, 2000)


def test_no_documents_have_no_phrases(spark):
    assert collocations(no_documents(spark)).count() == 0
