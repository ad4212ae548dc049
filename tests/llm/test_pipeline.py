"""The whole pipeline on documents that lack labels or ids."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from gustline.session import fresh_dir
from tests.llm.texts import prose

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, known_id long,"
           " name string, bits long")


def test_distinct_texts_survive_to_the_last_stage(spark):
    random_ = random.Random(4)
    texts = [prose(random_, 80) for _ in range(120)]
    copies = texts[:10] + [t + " \n" for t in texts[10:20]]
    cases = {"unlabelled": (None, lambda i: i), "no ids": ("en", lambda i: None),
             "repeated ids": ("en", lambda i: i % 3)}
    # One source keeps its share, so a document is there once on average.
    for name, (lang, doc_id) in cases.items():
        base = fresh_dir(spark, "pipeline-test")
        rows = [(doc_id(i), t, lang, "s", None, 1, "x", 2) for i, t in enumerate(texts + copies)]
        spark.createDataFrame(rows, COLUMNS).write.parquet(f"{base}/documents.parquet")
        docs = spark.read.parquet(f"{base}/documents.parquet")
        for stage, function in corpus_pipeline.STAGES[:3]:
            docs = function(spark, docs, base)
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(",")], stage
        assert sorted(r.text.strip() for r in docs.collect()) == sorted(t.strip() for t in texts), name
        if name == "no ids" and "TOKENIZER_DIR" in os.environ:
            packed = corpus_pipeline.run(spark, base)
            assert packed.agg({"length": "sum"}).first()[0] > 60 * 80
