"""Packing documents into training sequences by concatenating and cutting.

Documents become token ids, each closed by an end token, and are laid end to
end.  Tokens are counted per partition, a prefix sum over the partitions'
totals gives every document its place in the whole, and the whole is cut every
``length`` tokens.  Only the last sequence can need padding.  The pieces are
the boundary records: which tokens of which document stand where.
"""

from __future__ import annotations

import os
import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from gustline.llm.tables import documents, written

SEQUENCE_LENGTH = 2048
END_TOKEN = 1


class WordTokens(dict):
    """Token ids, as little-endian 32-bit integers, of words between white space.

    For tokenizers that never join text across white space, so that a text's
    ids are its words' ids in turn.  Words are remembered, up to ``most`` of
    them.  Where the tokenizer leaves plain letters as they are but for their
    case, its model alone gives their ids, at a fraction of the cost.
    """

    def __init__(self, tokenizer_json: str, most: int = 1_500_000):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        # The letters up to U+00FF, as a byte-level vocabulary spells them.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelled = {c: spell(chr(c))[0][0] for c in range(0x80, 0x100)}
        self.plain = all(self._whole(w) == self._letters(w)
                         for w in ("The", "quick", "FOXES", "x", "Über", "ÉCOLE", "niño"))

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(
            word.lower().translate(self.spelled))]

    def _is_plain(self, word: str) -> bool:
        return self.plain and word.isalpha() and max(word) < "\u0100"

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._is_plain(text):
            found = self._letters(text)
        elif text[-1] in ".," and self._is_plain(text[:-1]):
            # A full stop or comma after a letter is a token of its own.
            return self._kept(word, self[word[:-1]] + self[word[-1:]])
        else:
            found = self._whole(text)
        return self._kept(word, struct.pack(f"<{len(found)}I", *found))

    def _kept(self, word: bytes, ids: bytes) -> bytes:
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


_WORDS: dict[int, WordTokens] = {}


def tokenized(docs: DataFrame, tokenizer_path: str, end_token: int = END_TOKEN,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, part, before, n_tokens, ids)`` per row: its token ids and how many
    tokens stand before it in partition ``part``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    end = np.array([end_token], "<u4").tobytes()

    def encoded(batches):
        key = hash(model.value)
        if key not in _WORDS:  # a worker process serves many tasks
            _WORDS.clear()
            _WORDS[key] = WordTokens(model.value)
        words, part, before = _WORDS[key], TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                ids = [b"".join(map(words.__getitem__, (t.as_py() or "").encode().split())) + end
                       for t in some.column(1)]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                places = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(places), pa.array(counts), pa.array(ids, pa.binary())],
                    ["id", "part", "before", "n_tokens", "ids"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        encoded, f"id {id_type}, part int, before long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH,
         end_token: int = END_TOKEN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    Columns: the id, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian 32-bit token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` of the piece in its sequence.  Every row of
    ``docs`` is packed, repeated ones as often as they come; a null or empty
    text is its end token alone.  Other columns are ignored.
    """
    tokens = written(tokenized(docs, tokenizer_path, end_token, id_col, text_col), "tokens")
    # One row per partition: the window sees as many rows as there were tasks.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written(totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0))
                                  .alias("base")), "token-bases")
    first = F.col("base") + F.col("before")
    begin = F.greatest(F.col("sequence_id") * length - F.col("first"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * length - F.col("first"), F.col("n_tokens"))
    return (tokens.join(bases, "part").withColumn("first", first)
            .withColumn("sequence_id", F.explode(F.sequence(
                F.floor(F.col("first") / length),
                F.floor((F.col("first") + F.col("n_tokens") - 1) / length))))
            .withColumn("start", begin).withColumn("length", end - begin)
            .select(F.col("id").alias(id_col), "start", "length",
                    F.substring("ids", (F.col("start") * 4 + 1).cast("int"),
                                (F.col("length") * 4).cast("int")).alias("ids"),
                    F.col("n_tokens").alias("doc_tokens"), "sequence_id",
                    (F.col("first") + F.col("start") - F.col("sequence_id") * length)
                    .alias("offset")))


def word_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 2048, with a checksum
    of every piece."""
    pieces = pack(documents(spark, base_dir), word_tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
