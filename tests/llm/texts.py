"""Made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id long, hash string,"
          " copy int, count long, block string")


def prose(random_: random.Random, words: int) -> str:
    """Invented words in invented sentences."""
    parts = ["the", "an", "er", "in", "ti", "on", "re", "sh", "ed", "ou", "bl", "ka", "mo", "zu"]
    made = ["".join(random_.choice(parts) for _ in range(random_.randint(1, 4)))
            for _ in range(words)]
    return " ".join(w + (".\n" if random_.random() < 0.05 else "") for w in made)


def odd_texts(seed: int = 5, plain: int = 40) -> list[str | None]:
    """Plain texts, copies, near copies, empty, null, very long and strange ones."""
    random_ = random.Random(seed)
    texts: list[str | None] = [prose(random_, random_.randint(1, 300)) for _ in range(plain)]
    shared = prose(random_, 60)
    long_text = prose(random_, 6000)
    texts += [texts[3], texts[3], texts[3] + " \n", texts[4].replace(" ", "\t") if texts[4] else "",
              None, None, "", "  \n\t ", "a", "a b c", "Z" * 5000, "1" * 3000, "to be " * 400,
              long_text, long_text + " end", "x " + shared + " y", shared, "q " + shared,
              "Ünïcode ß text 中文字符 😀 İstanbul K", "<|endoftext|> it's, DON'T. café, naïve."]
    return texts


def odd_documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """The texts as rows whose other columns are null or named like anything."""
    texts = odd_texts() if texts is None else texts
    rows = [(i * 3 + 1, t, None if i % 4 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}",
             None, 7, "h", 9, 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
