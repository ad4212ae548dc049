"""License notices: named phrases, and passages that contain a license template.

A template is looked for in every window of words a little longer than itself,
wherever lines break.  Texts are cut into overlapping blocks, so that each
window lies whole in one of them, and an exact set-similarity join finds the
blocks that can hold one.  Only words of some template can count, so a block is
the set of those words it holds, ordered from the rarest in the corpus to the
commonest.  A block that holds enough of a template must share one of the
template's rarest words with it (prefix filter), must have enough words (length
filter), and must have enough left after the first shared one (positional
filter).  In what passes, the windows are counted.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.tables import documents

# A word is a run of ASCII letters, digits and non-ASCII characters.
NO_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{NO_WORD}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}



class Notice(NamedTuple):
    """What a template shows.  Licenses quote each other's words, so a window
    counts only if it has all of ``needs`` and none of ``excludes``."""

    label: str
    needs: str = ""
    excludes: str = ""


_LESSER = "lesser library affero"
_RESTRICTED = "noncommercial noderivatives noderivs sharealike nc nd sa"
_CC = "Creative Commons Attribution-{} 4.0 International License"

# Passages as they stand in the licenses' own notices.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": Notice("apache", "apache"),
    "This work is licensed under the GNU General Public License": Notice("gpl", "gnu", _LESSER),
    "it under the terms of the GNU General Public License as published by": Notice("gpl", "gnu", _LESSER),
    "it under the terms of the GNU Lesser General Public License as published by":
        Notice("lgpl", "gnu lesser"),
    "it under the terms of the GNU Affero General Public License as published by":
        Notice("agpl", "gnu affero"),
    "Permission is hereby granted, free of charge, to any person obtaining a copy": Notice("mit"),
    "Released under the MIT License": Notice("mit", "mit"),
    "Released under the BSD License": Notice("bsd", "bsd"),
    "Redistribution and use in source and binary forms, with or without": Notice("bsd"),
    "This Source Code Form is subject to the terms of the Mozilla Public License":
        Notice("mpl", "mozilla"),
    "Licensed under the Mozilla Public License, Version 2.0": Notice("mpl", "mozilla"),
    "Permission to use, copy, modify, and/or distribute this software for any": Notice("isc"),
    "This work is licensed under a Creative Commons Attribution 4.0 International License":
        Notice("cc-by", "commons attribution", _RESTRICTED),
    _CC.format("ShareAlike"): Notice("cc-by-sa", "commons sharealike", "noncommercial"),
    _CC.format("NonCommercial"):
        Notice("cc-by-nc", "commons noncommercial", "noderivatives noderivs sharealike"),
    _CC.format("NoDerivatives"): Notice("cc-by-nd", "commons noderivatives", "noncommercial"),
    _CC.format("NonCommercial-ShareAlike"): Notice("cc-by-nc-sa", "commons noncommercial sharealike"),
    _CC.format("NonCommercial-NoDerivatives"):
        Notice("cc-by-nc-nd", "commons noncommercial noderivatives"),
    "This is free and unencumbered software released into the public domain":
        Notice("unlicense", "unencumbered"),
}


def template_words(template: str) -> set[str]:
    return set(re.findall(WORD, template.translate(str.maketrans(UPPER, LOWER))))


def _lower(text: Column) -> Column:
    """``text`` in lower case, for comparison with ASCII words.

    The Kelvin sign and the dotted capital I, whose lower case has ASCII
    letters, give way to another letter first, so only A-Z become a-z."""
    return F.lower(F.replace(F.replace(text, F.lit("\u212a"), F.lit("\u212b")),
                             F.lit("\u0130"), F.lit("\u212b")))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _text_array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def window_words(template: str, threshold: float) -> int:
    """How many words in a row may hold a template: room for as large a share
    of other words as may be missing."""
    return math.ceil(len(re.findall(WORD, template)) / threshold - 1e-9)


def texts_with_templates(docs: DataFrame, templates: dict[str, Notice] = TEMPLATES,
                         threshold: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``(id, template, label, containment)``: each template of whose distinct
    words some window of ``window_words`` holds at least ``threshold``, as its
    notice allows, and the largest share that one holds."""
    wanted = {t: words for t in templates if (words := template_words(t))}
    vocabulary = sorted(set().union(*wanted.values()))
    texts = docs.select(F.col(id_col).alias("id"), _lower(F.col(text_col)).alias("text"))

    # In how many documents each template word stands: one count per word
    # reaches the driver.
    counted = {row["word"]: row["count"] for row in (
        texts.select(F.explode(F.array_intersect(_words(F.col("text")), _text_array(vocabulary)))
                     .alias("word")).groupBy("word").count().collect())}
    order = sorted(vocabulary, key=lambda w: (counted.get(w, 0), w))
    prefixes = []
    for template, words in wanted.items():
        ordered = sorted(words, key=order.index)
        needed = max(1, math.ceil(threshold * len(words) - 1e-9))
        notice = templates[template]
        needs = notice.needs.split()
        # A word that no match lacks finds them all alone.
        prefix = ([min(needs, key=order.index)] if needs
                  else ordered[:len(words) - needed + 1])
        prefixes += [(template, notice.label, needs, notice.excludes.split(), ordered, needed,
                      window_words(template, threshold), place, word)
                     for place, word in enumerate(prefix)]
    index = docs.sparkSession.createDataFrame(
        prefixes, "template string, label string, needs array<string>, excludes array<string>,"
                  " template_words array<string>, needed int, window int, template_place int,"
                  " word string")
    # Only texts and blocks with a word of some template's prefix are taken apart.
    rare_words = sorted({row[-1] for row in prefixes})
    rare = "|".join(map(re.escape, rare_words)) or r"(?!)"
    step = max([row[6] for row in prefixes], default=1)
    has_rare = f"(?<![^{NO_WORD}])(?:{rare})(?![^{NO_WORD}])"
    starts = F.sequence(F.lit(1), F.size("all_words"), F.lit(step))
    held = (texts.where(F.col("text").rlike(has_rare))
            .select("id", _words(F.col("text")).alias("all_words"))
            .select("id", F.explode(F.transform(
                starts, lambda i: F.slice("all_words", i, F.lit(2 * step)))).alias("block"))
            .where(F.arrays_overlap("block", _text_array(rare_words)))
            .select("id", "block", F.array_intersect(_text_array(order), F.col("block"))
                    .alias("words"))
            .select("id", "block", "words", F.posexplode("words").alias("place", "word")))
    # What a needed word finds may also share words that are rarer than it.
    left = F.when(F.size("needs") > 0, F.size("words")).otherwise(F.least(
        F.size("template_words") - F.col("template_place"), F.size("words") - F.col("place")))
    shared = F.size(F.array_intersect("template_words", "words"))
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("block") - F.col("window") + 1, F.lit(1))),
        lambda i: F.slice("block", i, F.col("window")))
    allowed = F.filter(windows, lambda w: (F.size(F.array_except("needs", w)) == 0)
                       & ~F.arrays_overlap("excludes", w))
    most = F.array_max(F.transform(
        allowed, lambda w: F.size(F.array_intersect("template_words", w))))
    # The index has a few rows for each template, however large the corpus is.
    return (held.join(F.broadcast(index), "word").where(left >= F.col("needed"))
            .where(shared >= F.col("needed"))
            .select("id", "template", "label", "needed", F.size("template_words").alias("size"),
                    most.alias("most"))
            .where("most >= needed").groupBy("id", "template", "label")
            .agg(F.max(F.col("most") / F.col("size")).alias("containment")))


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand in a row in the array ``words``."""
    wanted = phrase.split()
    last = F.size(words) - len(wanted)
    return F.when(last >= 0, F.filter(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.slice(words, i + 1, F.lit(len(wanted))) == _text_array(wanted))
    ).otherwise(F.array().cast("array<int>"))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda place: F.struct(place.alias("place"),
                                                      F.lit(label).alias("label")))


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                    templates: dict[str, Notice] = TEMPLATES, threshold: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its license labels.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` of the places
    where a phrase stands (words count from 0; null without one);
    ``base_labels`` from phrases and ``labels`` from templates too, sorted and
    comma-joined; ``score``, the best template containment, or 1 with a phrase.
    A null text counts as empty.  Rows that share an id share template labels.
    """
    gap = f"[{NO_WORD}]+"
    some = "|".join(gap.join(map(re.escape, phrase.split())) for phrase in phrases)
    texts = docs.select(F.col(id_col).alias("id"),
                        _lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    text = F.col("text")
    read = texts.select("id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                       F.when(text.rlike(some), _words(text))
                       .otherwise(F.array().cast("array<string>")).alias("words"))
    found = F.flatten(F.array(*[_labelled(phrase_places(F.col("words"), phrase), label)
                                for phrase, label in phrases.items()]))
    base = read.select("id", "n_words", found.alias("found"))
    by_template = (texts_with_templates(docs, templates, threshold, id_col, text_col)
                   .groupBy(F.col("id").alias("labelled_id"))
                   .agg(F.collect_set("label").alias("more"), F.max("containment").alias("best")))
    labels = F.coalesce("more", F.array().cast("array<string>"))
    return (base.join(by_template, F.col("id").eqNullSafe(F.col("labelled_id")), "left").select(
        F.col("id").alias(id_col), "n_words", F.size("found").cast("long").alias("n_base"),
        F.array_min("found.place").cast("long").alias("first_word"),
        F.array_max("found.place").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("found.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("found.label", labels)), ",").alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_notices(documents(spark, base_dir))
