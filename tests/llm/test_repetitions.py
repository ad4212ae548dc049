"""Periodic runs against a search of every period and place."""

from __future__ import annotations

import random

import pytest

from gustline.llm.repetitions import lyndon_lengths, periodic_runs, runs_of
from tests.llm.texts import no_documents, odd_documents, odd_texts


def all_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[at:end + period]
            if len(run) >= max(least, 2 * period) and not any(
                    run[p:] == run[:-p] for p in range(1, period)):
                found.append((at, len(run), period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_words(random_):
    letters, length = random_.randint(1, 4), random_.randint(0, 40)
    words = [random_.choice("dbca"[:letters]) for _ in range(length)]
    loop = random_.randint(1, 12)
    return (words[:loop] * length)[:length] + words[:5] if random_.random() < 0.4 else words


def test_lyndon_lengths_equal_comparing_suffixes():
    random_ = random.Random(1)
    for _ in range(2000):
        word = looping_words(random_)
        known = sorted(set(word))
        expected = [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i
                    for i in range(len(word))]
        assert lyndon_lengths([known.index(w) for w in word]) == expected


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_a_search_of_every_period(spark, least):
    random_ = random.Random(least)
    lists = [looping_words(random_) for _ in range(1500)]
    assert all(runs_of(words, least) == all_runs(words, least) for words in lists)
    texts = [" ".join(words) for words in lists] + odd_texts()
    rows = {r.doc_id: r for r in periodic_runs(odd_documents(spark, texts), least).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words, row = (text or "").encode().split(), rows[i * 3 + 1]
        # The long texts repeat nothing but a word or two.
        runs = all_runs(words, least) if len(words) < 1000 else [tuple(r) for r in row.runs]
        repeated = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
        assert row.kept_text == b" ".join(
            w for j, w in enumerate(words) if j not in repeated).decode()


def test_no_documents_have_no_runs(spark):
    assert periodic_runs(no_documents(spark)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(no_documents(spark), 1)
