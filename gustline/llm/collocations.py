"""Collocations: phrases whose words stand together more often than apart.

Every word of a piece of text leads one window: itself and the three words
after it, padded where the piece ends.  Only these longest windows are counted.
A ROLLUP over their columns then gives the count of every shorter phrase, as
each phrase is the beginning of the windows that its occurrences lead.

Most windows occur once.  They are dealt into buckets by how they begin, where
each is cut back to its longest beginning that is frequent, so the ROLLUP sees
only phrases that matter, with all their occurrences.  Two words begin enough
windows to fill a bucket only if they are very common; such beginnings are
looked up in a sample first, and their windows are dealt by one word more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.tables import documents, written

LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
BUCKET_BYTES = 2 << 20
ROWS_AT_ONCE = 2048
BREAK = b"\n"
# A-Z in lower case, tabs as spaces, and all that ends a piece as a line feed.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r",
                         bytes(range(97, 123)) + b" " + BREAK * 9)


def lead_windows(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The texts' distinct words, and the window that each of their words
    leads, as a row of positions among the distinct words ("" is padding)."""
    plain = "\n".join(t or "" for t in texts).encode().translate(_PLAIN)
    tokens = [t for t in plain.replace(BREAK, b" \n ").split(b" ") if t]
    coded = pa.array([b"", BREAK, *tokens, *[BREAK] * LONGEST], pa.large_binary()).dictionary_encode()
    codes, count = coded.indices.to_numpy()[2:], len(tokens)
    windows = np.zeros((count, LONGEST), np.int64)
    goes_on = np.ones(count, bool)
    for i in range(LONGEST):
        goes_on &= codes[i:count + i] != 1
        windows[goes_on, i] = codes[i:count + i][goes_on]
    return coded.dictionary, windows[windows[:, 0] > 0]


def _beginnings(words: pa.Array, windows: np.ndarray, lang: str) -> np.ndarray:
    """A hash of the first one to four words of each window."""
    seed = xxhash.xxh64_intdigest(lang)
    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()], np.uint64)
    found = hashes[windows]
    for i in range(1, LONGEST):
        before = found[:, i - 1]
        found[:, i] += (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return found


def _by_language(batches):
    """``(language, texts)`` of a few rows at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            for lang in pc.unique(part.column(0)):
                yield lang.as_py(), part.column(1).filter(pc.equal(part.column(0), lang)).to_pylist()


def _common_beginnings(source: DataFrame, least: int, buckets: int) -> np.ndarray:
    """Hashes of the two and three words that begin enough windows to fill a
    bucket, judged by a hundredth of the texts.  There are at most two for each
    bucket, and all occur ``least`` times."""
    def counted(batches):
        for lang, texts in _by_language(batches):
            found = _beginnings(*lead_windows(texts), lang)
            hashes, counts = np.unique(found[:, 1:3], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(hashes, np.uint64(0)).view(np.int64)),
                 pa.array(np.append(counts, len(found)))], ["beginning", "n"])

    counts = (source.sample(0.01, seed=1).mapInArrow(counted, "beginning long, n long")
              .groupBy("beginning").agg(F.sum("n").alias("n")))
    everything = counts.where("beginning = 0").first()
    if everything is None:
        return np.empty(0, np.uint64)
    common = counts.where((F.col("beginning") != 0) & (F.col("n") >= max(
        least, everything["n"] // buckets))).select("beginning").collect()
    return np.array([row[0] for row in common], np.int64).view(np.uint64)


def _cut_to_frequent(windows: np.ndarray, sure: np.ndarray, least: int) -> np.ndarray:
    """The windows without the words after their longest beginning that occurs
    ``least`` times or is ``sure`` to."""
    windows, frequent, numbers = windows.copy(), np.ones(len(windows), bool), windows[:, 0]
    size = windows.max(initial=0) + 1
    for i in range(1, LONGEST):
        _, numbers, counts = np.unique(numbers * size + windows[:, i], return_inverse=True,
                                       return_counts=True)
        frequent &= (counts[numbers] >= least) | sure[:, i]
        windows[~frequent, i:] = 0
    return windows


def _frequent_windows(docs: DataFrame, least: int, text_col: str, group_col: str) -> DataFrame:
    """``(lang, w1, w2, w3, w4, n)``: all windows, cut back; rows may repeat."""
    source = docs.select(
        F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("lang"),
        F.col(text_col).cast("string").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    common = _common_beginnings(source, least, buckets)

    def dealt(batches):
        for lang, texts in _by_language(batches):
            words, windows = lead_windows(texts)
            if not len(windows):
                continue
            found = _beginnings(words, windows, lang)
            by = found[:, 1]
            for i in (1, 2):
                by = np.where(np.isin(found[:, i], common) & (by == found[:, i]), found[:, i + 1], by)
            bucket = (by % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((by, bucket))
            numbers, first = np.unique(bucket[order], return_index=True)
            ends = np.append(first, len(order)) * LONGEST
            names = np.array(words.to_pylist(), object)[windows[order].ravel()].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(numbers)), pa.array(numbers.astype(np.int32)),
                 pa.array([b" ".join(names[start:end]).decode()
                           for start, end in zip(ends, ends[1:])], pa.string())],
                ["lang", "bucket", "words"])

    def cut(bucket: pa.Table) -> pa.Table:
        tokens = pa.array(["", *" ".join(bucket["words"].to_pylist()).split(" ")], pa.large_string())
        coded = tokens.dictionary_encode()
        windows = coded.indices.to_numpy()[1:].reshape(-1, LONGEST).astype(np.int64)
        lang = bucket["lang"][0].as_py()
        sure = np.isin(_beginnings(coded.dictionary, windows, lang), common)
        found = pa.table(list(_cut_to_frequent(windows, sure, least).T), WORDS).group_by(
            WORDS).aggregate([([], "count_all")])
        return pa.table([pa.repeat(lang, len(found)),
                         *[coded.dictionary.take(found[w].combine_chunks()).cast(pa.string())
                           for w in WORDS], found["count_all"]], ["lang", *WORDS, "n"])

    return (source.mapInArrow(dealt, "lang string, bucket int, words string")
            .groupBy("lang", "bucket").applyInArrow(
                cut, "lang string, " + ", ".join(f"{w} string" for w in WORDS) + ", n long"))


def phrase_counts(docs: DataFrame, least: int = 30, text_col: str = "text",
                  group_col: str = "lang") -> DataFrame:
    """``(lang, words, f)``: the occurrences of every phrase of one to four
    words that has at least ``least`` of them, and of all words under an empty
    list."""
    longest = written(_frequent_windows(docs, least, text_col, group_col)
                      .groupBy("lang", *WORDS).agg(F.sum("n").alias("n")), "windows")
    # Grouping sets mark a summed column by a bit, the last column's lowest.
    summed = longest.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("over"))
    phrases = summed.where("lang is not null").select("lang", F.slice(
        F.array(*WORDS), F.lit(1), LONGEST - F.bit_count("over")).alias("words"), "f")
    return phrases.where((F.size("words") == 0) | (
        (F.col("f") >= least) & ~F.array_contains("words", "")))


def _exact(value: str | Column) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(28,0)")


def _cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the counts ``l`` and ``r`` of its lowest-scoring cut."""
    parts = phrases.select("lang", "words", F.col("f").alias("a"), F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("first"),
        F.slice("words", F.col("k") + 1, F.size("words")).alias("rest"))
    left = counts.select("lang", F.col("words").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("words").alias("rest"), F.col("f").alias("r"))
    score = F.expr("cast(2000000 * cast(a as decimal(28,0)) div "
                   "(cast(l as decimal(28,0)) + cast(r as decimal(28,0))) as long)")
    scored = (parts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .withColumn("score", score))
    return scored.groupBy("lang", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _mostly_inside(phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases of which a longer one makes up ``percent`` of the places."""
    spans = F.expr("""flatten(transform(sequence(2, size(words) - 1), size_ ->
        transform(sequence(1, size(words) - size_ + 1), at -> slice(words, at, size_))))""")
    inside = (phrases.where(F.size("words") > 2)
              .select("lang", F.col("f").alias("longer"), F.explode(spans).alias("words"))
              .groupBy("lang", "words").agg(F.max("longer").alias("longer")))
    return (phrases.join(inside, ["lang", "words"])
            .where(_exact("longer") * 100 >= _exact("f") * percent).select("lang", "words"))


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, most: int = 2000,
                 text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to four words in each language.

    A-Z count as lower case; pieces end at ``. , ; : ! ?`` and line breaks, and
    words at spaces and tabs.  A phrase that occurs ``a`` times, at least
    ``least``, and is cut into parts that occur ``l`` and ``r`` times scores
    2,000,000 * a / (l + r), rounded down; its weakest cut counts, of equal ones
    the first.  Phrases that stand inside one longer frequent phrase in
    ``inside_percent`` of their places are left out.

    Columns: lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score.  A null language is ``und``; null and empty texts have no words,
    repeated rows count again, and other columns are ignored.
    """
    counts = written(phrase_counts(docs, least, text_col, group_col), "phrases")
    phrases = counts.where(F.size("words") > 1)
    best = _cuts(phrases, counts.where(F.size("words") > 0)).join(
        _mostly_inside(phrases, inside_percent), ["lang", "words"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (best.withColumn("phrase", F.array_join("words", " "))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in the documents table."""
    return collocations(documents(spark, base_dir))
