"""Mixing, packing, language, quality, licenses, personal data and piecewise
fingerprints on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm import language, licenses, mixing, packing, pii, piecewise, quality
from tests.llm.texts import no_documents, odd_documents, odd_texts, prose


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "word " * 9, "big" if i % 10 else "small" if i % 20 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = [r.source for r in mixing.mix_sources(docs, {"big": 1, "small": 3}).collect()]
    assert None not in drawn
    assert len(drawn) == pytest.approx(20_000, rel=0.05)
    assert drawn.count("small") / len(drawn) == pytest.approx(0.75, abs=0.02)
    kept = mixing.mix_sources(docs, flatten=1.0).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in kept} == {
        "big": pytest.approx(18_000, rel=0.05), "small": pytest.approx(1000, rel=0.2),
        None: pytest.approx(1000, rel=0.2)}


def test_mixing_counts_follow_a_poisson_distribution(spark):
    docs = spark.createDataFrame([(i, "", "s") for i in range(30_000)],
                                 "doc_id long, text string, source string")
    times = np.bincount(np.bincount([r.doc_id for r in mixing.mix_sources(docs).collect()],
                                    minlength=30_000), minlength=5) / 30_000
    assert times[:4] == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.01)


def test_mixing_keeps_columns_and_is_repeatable(spark):
    docs = odd_documents(spark)
    first, again = (mixing.mix_sources(docs, seed=3) for _ in range(2))
    assert set(docs.columns) | {"target_share", "rate"} == set(first.columns)
    key = lambda r: (r.doc_id, r.copy)
    assert sorted(map(key, first.collect())) == sorted(map(key, again.collect()))
    assert mixing.mix_sources(docs, {}).count() == 0
    assert mixing.mix_sources(no_documents(spark)).count() == 0


def test_packing_is_an_exact_round_trip(spark):
    path = packing.word_tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    docs = odd_documents(spark)
    expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
                for r in docs.collect()}
    pieces = packing.pack(docs, path, length=256).collect()
    back, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(back.setdefault(p.doc_id, [])) and p.length == len(ids) > 0
        assert p.doc_tokens == len(expected[p.doc_id])
        back[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert back == expected
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or number == len(sequences) - 1
    assert packing.pack(no_documents(spark), path).count() == 0


def test_language_of_held_out_texts(spark):
    random_ = random.Random(1)
    # Two invented languages that share some words.
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ver"]}

    def text(lang):
        return " ".join("und" if random_.random() < 0.2 else
                        "".join(random_.choices(syllables[lang], k=random_.randint(1, 4)))
                        for _ in range(30))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id >= 60"))
    got = {r.doc_id: r for r in language.identify(docs.where("doc_id < 60"), model).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.9 for i, _, lang in rows[:60])
    odd = language.identify(odd_documents(spark, [None, "", "12 ½ !", "中文", "kato kato"]), model)
    found = {r.doc_id: (r.lang_pred, r.score) for r in odd.collect()}
    assert [found[i] for i in (1, 4, 7)] == [("und", 0.0)] * 3
    assert found[10] == ("aa", 0.5) and found[13][0] == "aa"


def test_language_of_texts_without_spaces_counts_all_letters():
    grams = {"ka": 0, "un": 1}
    model = language.LanguageModel(["aa", "bb"], {}, grams, np.log([[0.9, 0.1], [0.1, 0.9]]))
    scorer = language.Scorer(model)
    assert scorer.text("ka" * 32 + "un" * 500)[0] == "bb"
    assert scorer.text("un" * 32 + "ka" * 500)[0] == "aa"
    assert not scorer.unseen and scorer.text("kaka")[0] == "aa" and len(scorer.unseen) == 1


def test_language_stage_judges_each_row_and_keeps_all_without_labels(spark):
    text = {"en": "the cat and the dog were in the house with them", "de": "der Hund und die Katze"}
    rows = [(None if i % 2 else 7, text["en" if i % 3 else "de"], "en" if i % 3 else "de", i)
            for i in range(60)] + [(7, None, "en", 60), (None, "123 !", None, 61), (7, "", "de", 62)]
    schema = "doc_id long, text string, lang string, known_id long"
    docs = spark.createDataFrame(rows, schema)
    for part in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = language.with_known_language(part)
        assert kept.schema == part.schema
        assert sorted(r.known_id for r in kept.collect()) == list(range(60))
    assert language.with_known_language(docs.limit(0)).count() == 0


def test_mixing_draws_rows_without_ids_apart(spark):
    rows = [(None, f"text {i}", f"s{i % 2}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        texts = [r.text for r in mixing.mix_sources(docs, flatten=1.0, seed=seed).collect()]
        assert 300 < len(texts) < 500 and 200 < len(set(texts)) < 300


def test_language_without_labels_is_undetermined(spark):
    model = language.fit_languages(no_documents(spark))
    got = language.identify(odd_documents(spark), model).collect()
    assert len(got) == len(odd_texts()) and {r.lang_pred for r in got} == {"und"}


def test_quality_of_held_out_texts(spark):
    random_ = random.Random(1)
    # Poor texts repeat each word a few times.
    texts = [prose(random_, 80) if i % 3 else
             " ".join(w for w in prose(random_, 20).split() for _ in range(4)) for i in range(400)]
    good = [int(i % 3 > 0) for i in range(400)]
    model = quality.fit_quality(texts[:300], good[:300])
    docs = odd_documents(spark, texts[300:])
    got = sorted((r.doc_id, r.score) for r in quality.score_quality(docs, model).collect())
    right = [(score >= 0.5) == bool(label) for (_, score), label in zip(got, good[300:])]
    assert np.mean(right) > 0.9
    scores = [r.score for r in quality.score_quality(odd_documents(spark), model).collect()]
    assert len(scores) == len(odd_texts()) and all(0 <= s <= 1 for s in scores)
    assert quality.fit_quality(texts, [1] * 400) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}


def test_labelled_sample_skips_nulls(spark):
    labels = spark.createDataFrame([(1, 1), (4, None), (7, 0), (999, 1)], "doc_id long, quality int")
    texts, good = quality.labelled_sample(odd_documents(spark, ["one", "two", "three"]), labels)
    assert (texts, good) == (["one", "three"], [1, 0])


def test_license_phrases_and_templates(spark):
    texts = ["See the GNU  general-public LICENSE, and CC BY. Apache\nLicense", None, "",
             "mit licenses; xmit license", "a\nLicensed under the apache license version 2.0 (the)",
             "word " * 3000 + "MIT License",
             "terms: Permission is hereby granted free of charge to any person obtaining copy",
             "Redistribution in source and binary forms", "cc by cc by", "naïve éMIT License"]
    got = {(r.doc_id - 1) // 3: tuple(r[1:]) for r in
           licenses.license_notices(odd_documents(spark, texts)).collect()}
    assert got[0] == (11, 3, 2, 9, "apache,cc-by,gpl", "apache,cc-by,gpl", 1.0)
    assert got[1] == got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[3] == (4, 0, None, None, "", "", 0.0)
    assert got[4] == (10, 1, 4, 4, "apache", "apache", 1.0)
    assert got[5] == (3002, 1, 3000, 3000, "mit", "mit", 1.0)
    assert got[6][1:6] == (0, None, None, "", "mit") and 0.8 <= got[6][6] < 1
    assert got[7][5] == "" and got[7][6] == 0.0
    assert got[8][1:4] == (2, 0, 2)
    assert got[9][:2] == (3, 0)


def test_template_join_equals_brute_force(spark):
    random_ = random.Random(6)
    vocabulary = [f"w{i}" for i in range(14)]
    templates = {}
    for i in range(12):
        words = random_.sample(vocabulary, random_.randint(1, 8))
        needs, excludes = words[:i % 3], [w for w in vocabulary if w not in words][:i % 2]
        templates[" ".join(words)] = licenses.Notice(f"t{i}", " ".join(needs), " ".join(excludes))
    texts = ["\n".join(" ".join(random_.choices(vocabulary + ["zz"], k=random_.randint(0, 12)))
                       for _ in range(8)) for _ in range(40)]
    docs = odd_documents(spark, texts)
    for threshold in (0.5, 0.8, 1.0):
        expected = set()
        for row in docs.collect():
            held = row.text.split()
            for t in templates:
                words, size = set(t.split()), licenses.window_words(t, threshold)
                windows = [set(held[i:i + size]) for i in range(max(1, len(held) - size + 1))]
                share = max((len(words & w) / len(words) for w in windows
                             if w >= set(templates[t].needs.split())
                             and not w & set(templates[t].excludes.split())), default=0)
                if share >= threshold:
                    expected.add((row.doc_id, t, templates[t].label, share))
        got = licenses.texts_with_templates(docs, templates, threshold).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_license_templates_are_found_across_line_breaks_but_not_scattered(spark):
    texts = []
    for template in licenses.TEMPLATES:
        words = template.split()
        texts += ["\n * ".join(" ".join(words[i:i + n]) for i in range(0, len(words), n))
                  for n in (1, 4, 7)]
    far = " word" * 40 + " "
    texts.append(far.join(["", "released", "under", "the", "license", ""]))
    got = [r.labels for r in sorted(licenses.license_notices(odd_documents(spark, texts)).collect(),
                                    key=lambda r: r.doc_id)]
    for i, notice in enumerate(licenses.TEMPLATES.values()):
        assert all(notice.label in found.split(",") for found in got[3 * i:3 * i + 3])
    assert got[-1] == ""


def test_look_alike_licenses_get_their_own_label_only(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms"
           " of the GNU {}General Public License as published by the Free Software Foundation")
    creative = "licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = {
        gnu.format(""): "gpl", gnu.format("Affero "): "agpl",
        "modify it under the terms of the GNU Lesser General Public License as published by the":
            "lgpl",
        "Released under the Apache License": "apache",
        "This work is released under the BSD license": "bsd",
        "Licensed under the Mozilla Public License, Version 2.0": "mpl",
        "This work is " + creative.format(""): "cc-by",
        "This work is " + creative.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        creative.format("-NonCommercial"): "cc-by-nc", creative.format("-ShareAlike"): "cc-by-sa",
        "Released under the terms of the license": ""}
    got = licenses.license_notices(odd_documents(spark, list(notices))).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(notices.values())


def _luhn(digits):
    values = [int(d) for d in digits[::-1]]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def _brute_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    names = ["email", "ip", "card", "phone"]
    found = [(m.start(), k, m.end(), names[k]) for k, (pattern, valid) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_personal_data_patterns_equal_brute_force(spark):
    random_ = random.Random(7)
    # Invented contact data and runs of the characters that make it up.
    parts = ["a.b@c.de", "@", "x@y", ".", "1.2.3.4", "300.1.1.1", "0255.1.2.3.4.5.6.7", "-", " ", "+",
             "4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
             "+49", "0", "12 34", "é", "😀", "\n", "m_", "@ex.com", "word "]
    texts = ["".join(random_.choices(parts, k=random_.randint(1, 25))) for _ in range(400)]
    texts.append("é a.b@c.de 1.2.3.4, " * 150)
    docs = odd_documents(spark, texts + odd_texts())
    expected = {r.doc_id: _brute_spans(r.text) for r in docs.collect()}
    got = pii.personal_data(docs).collect()
    assert {r.doc_id: [(s.start, s.end, s.kind) for s in r.base] for r in got} == expected


def test_personal_data_adds_credentials_but_no_prose(spark):
    texts = [f'word of text token = "{i:04x}{"9f3b7c1e5a2d" * 2}" and more' for i in range(30)]
    texts += [f"plain wordwordwordwordword{i} in text, uninterestingly-long-words" for i in range(60)]
    got = {r.doc_id: r.extra for r in pii.personal_data(odd_documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = [(s.start, s.end, s.kind) for s in got[i * 3 + 1]]
        assert spans == ([(22, 50, "secret")] if i < 30 else []), text


def test_piecewise_fingerprints_stay_near_after_edits(spark):
    random_ = random.Random(8)
    texts = [prose(random_, 400) for _ in range(30)]
    rows = [(i, t, t[:len(t) * 3 // 4] + prose(random_, 100), texts[i - 1], None)
            for i, t in enumerate(texts)] + [(90, None, "", "a", None), (91, "ab", "ab", "", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string, c string, text string")
    prints = piecewise.with_fingerprints(docs, {"a": "x", "b": "y", "c": "z"})
    got = {r[0]: r[1:] for r in prints.select(
        "doc_id", piecewise.likeness("x", "y"), piecewise.likeness("x", "z"), "text").collect()}
    assert all(got[i][0] > 0.5 > 0.3 > got[i][1] for i in range(30))
    assert got[90] == (1.0, 0.0, None) and got[91] == (1.0, 0.0, "t")


def test_piecewise_fingerprint_reads_whole_long_texts():
    text = "".join(map(str, range(400_000)))
    assert piecewise.fingerprint(text) != piecewise.fingerprint(text + "x")
    assert piecewise.fingerprint(text) == piecewise.fingerprint(str(text))
    assert max(map(len, piecewise.fingerprint("ab" * 50_000).split(":"))) <= 2 * piecewise.MOST + 1


def test_piecewise_fingerprints_of_long_repeated_texts_differ_in_their_tails(spark):
    random_ = random.Random(9)
    passage, other, third = (prose(random_, 60) for _ in range(3))
    docs = spark.createDataFrame([(passage * 400 + other * 400, passage * 400 + third * 400,
                                   passage * 400 + other * 380)], "a string, b string, c string")
    prints = piecewise.with_fingerprints(docs, {"a": "x", "b": "y", "c": "z"})
    unlike, alike = prints.select(piecewise.likeness("x", "y"), piecewise.likeness("x", "z")).first()
    assert unlike < 0.8 and alike > unlike
