"""Language identification: known words first, then shorter and shorter grams.

The model holds, per language, the log frequency of common words and of the
character n-grams inside words.  A known word scores by its own frequency.  An
unseen word falls back to its n-grams of the longest length at which any is
known.  A document's score is the posterior probability of its best language.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.mixing import uniform
from gustline.llm.tables import documents

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 5
# Longer words, such as whole texts written without spaces, hardly come again.
LONGEST_KEPT = 64


class LanguageModel(NamedTuple):
    """``words`` and ``grams`` map to rows of ``scores``, one column per language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample_docs: int = 1500,
                  vocabulary: int = 20_000) -> LanguageModel:
    """Learns from about ``sample_docs`` documents of each language, chosen by
    a hash of their ids and texts, keeping the ``vocabulary`` commonest words and as many
    n-grams.  Rows with a null text or language teach nothing."""
    labelled = labelled.select(
        F.struct(id_col, text_col).alias("drawn_by"), F.col(text_col).alias("text"),
        F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    chance = F.create_map(*[F.lit(x) for lang in languages
                            for x in (lang, min(1.0, sample_docs / sizes[lang]))])
    words = (labelled.where(uniform(1, F.col("drawn_by")) < F.element_at(chance, F.col("lang")))
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("gram"))
             .where("gram != ''").groupBy("lang", "gram").count().persist())
    padded = F.concat(F.lit(" "), "gram", F.lit(" "))
    grams = (words.select("lang", "count", F.explode(F.flatten(F.array(*[
        _grams(padded, n) for n in range(1, LONGEST_GRAM + 1)]))).alias("gram"))
        .groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    tables = [_common(counts, vocabulary) for counts in (words, grams)]
    words.unpersist()
    index = {lang: i for i, lang in enumerate(languages)}
    scores, places = [], []
    for rows in tables:
        counts = np.zeros((len(rows), len(languages)))
        for i, row in enumerate(rows):
            for lang, n in row["by_lang"]:
                counts[i, index[lang]] = n
        scores.append(np.log((counts + 0.5) / (counts.sum(0) + 0.5 * max(len(rows), 1))))
        places.append([row["gram"] for row in rows])
    return LanguageModel(languages, {w: i for i, w in enumerate(places[0])},
                         {g: i + len(places[0]) for i, g in enumerate(places[1])},
                         np.concatenate(scores))


def _grams(text: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))


def _common(counts: DataFrame, most: int) -> list:
    return (counts.groupBy("gram").agg(F.sum("count").alias("total"),
                                       F.collect_list(F.struct("lang", "count")).alias("by_lang"))
            .orderBy(F.desc("total"), "gram").limit(most).collect())


class Scorer:
    """Scores texts with a model, remembering the unseen words of recent ones."""

    def __init__(self, model: LanguageModel):
        self.model, self.unseen = model, {}

    def _back_off(self, word: str) -> list[int]:
        """The rows of the word's known n-grams, of the longest length with any."""
        padded, grams = f" {word} ", self.model.grams
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [grams[g] for i in range(len(padded) - n + 1)
                     if (g := padded[i:i + n]) in grams and g != " "]
            if known:
                return known
        return []

    def text(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; ``und`` and 0 without a letter."""
        counts = Counter(WORD.findall((text or "").lower()))
        if not self.model.languages or not any(c.isalpha() for word in counts for c in word):
            return UNKNOWN, 0.0
        rows, weights = [], []
        known, unseen = self.model.words, self.unseen
        for word, n in counts.items():
            row = known.get(word)
            if row is not None:
                rows.append(row)
                weights.append(n)
                continue
            found = unseen.get(word)
            if found is None:
                found = self._back_off(word)
                if len(word) <= LONGEST_KEPT:
                    if len(unseen) >= 200_000:
                        unseen.clear()
                    unseen[word] = found
            rows += found
            weights += [n / len(found)] * len(found) if found else []
        total = np.array(weights) @ self.model.scores[np.array(rows, np.int64)]
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` per row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model learned from nothing.  Letters the model never saw leave
    all languages equally likely.  Ties go to the first language in order.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.text(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["id", "lang_pred", "score"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scored, f"id {id_type}, lang_pred string, score double"
                             ).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = documents(spark, base_dir)
    found = identify(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def with_known_language(docs: DataFrame, min_score: float = 0.5,
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is found with ``min_score`` or more,
    learned from their own ``lang`` labels.

    Each row is judged by its text alone, whatever its id and other columns
    are.  Texts that are null or have no letter go; if no row has a label and a
    text to learn from, all others stay.
    """
    model, at = fit_languages(docs), docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            texts = [t.as_py() for t in batch.column(at)]
            if len(shared.value.scores):
                found = [scorer.text(t) for t in texts]
                keep = [lang != UNKNOWN and score >= min_score for lang, score in found]
            else:
                keep = [bool(WORD.search(t or "")) for t in texts]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
