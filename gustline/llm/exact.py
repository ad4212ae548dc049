"""Exact duplicates by content-defined chunk recipes.

A text, without its white space, is cut into chunks that end at the first
sentence mark after ``CHUNK_CHARS`` characters, so equal passages are cut
alike wherever they stand.  Each chunk gets a 64-bit identifier, and a text is
known by its recipe: the ordered list of its chunks' identifiers.  Chunk texts
cross the network once, combined before the shuffle, to verify that an
identifier names one chunk text only; from then on only recipes move.
Where different chunks do share an identifier, which chance makes rare but
certain in a large corpus, their texts are compared as well, so equality is
exact at any size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.tables import documents, one_row_each, row_name, written

WHITE_SPACE = " \t\n\x0b\f\r"
CHUNK_CHARS = 1024
CHUNK = rf"(?s).{{{CHUNK_CHARS},{8 * CHUNK_CHARS - 1}}}?[.!?;。！？]|.{{1,{8 * CHUNK_CHARS}}}"


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: its group of texts equal up to white space.

    Columns: the id, ``keep_id`` (of the group's row with the most code points
    in its original text, then the smallest id, null last), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).  A null
    text counts as empty, and empty texts equal each other.  Rows that repeat
    an id with texts of one length share one decision.  Other columns are
    ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    chunked = (docs.select(F.col(id_col).alias("id"), F.length(text).alias("n_chars"),
                           F.translate(text, WHITE_SPACE, "").alias("bare"))
               .select("id", "n_chars", F.sha2("bare", 256).alias("text_sha256"),
                       F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)).alias("chunks")))
    recipes = written(chunked.withColumn("recipe", F.transform("chunks", lambda chunk: identifier(chunk)))
                      .drop("chunks"), "recipes")

    verified = chunked.select(F.explode("chunks").alias("chunk")).distinct()
    ambiguous = written(verified.groupBy(identifier(F.col("chunk")).alias("chunk_id")).count()
                        .where("count > 1").select("chunk_id"), "ambiguous-identifiers")
    spelled = (chunked.select("id", "text_sha256", F.posexplode("chunks").alias("place", "chunk"))
               .withColumn("chunk_id", identifier(F.col("chunk")))
               .join(ambiguous, "chunk_id")
               .groupBy("id", "text_sha256")
               .agg(F.sort_array(F.collect_set(F.struct("place", "chunk"))).alias("spelled")))
    spelled = written(spelled, "spelled-chunks").withColumnsRenamed(
        {"id": "spelled_id", "text_sha256": "spelled_sha256"})
    known = recipes.join(spelled, F.col("id").eqNullSafe(F.col("spelled_id"))
                         & (F.col("text_sha256") == F.col("spelled_sha256")), "left")
    known = known.select("id", "n_chars", "text_sha256",
                         F.struct("recipe", F.coalesce(F.col("spelled.chunk"),
                                                       F.array().cast("array<string>"))
                                  .alias("texts")).alias("content"))

    # Groups are written first: then the join has no work to share a key's rows
    # for, and Spark spreads those of a large group over tasks.
    groups = written(known.groupBy("content").agg(
        F.count("*").alias("size"),
        F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"))).alias("best"))
        .where("size > 1"), "groups-of-copies")
    alone, best_id, longest = F.col("size").isNull(), F.col("best.id"), -F.col("best.col1")
    return known.join(groups, "content", "left").select(
        F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(best_id).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (alone | (F.col("id").eqNullSafe(best_id) & (F.col("n_chars") == longest))).alias("kept"),
        "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of equal texts, the one that
    ``exact_groups`` keeps, also where ids are null or repeated."""
    named = docs.select(row_name(id_col, text_col).alias("name"), F.col(text_col))
    kept = exact_groups(named, "name", text_col).where("kept")
    return one_row_each(docs, kept, id_col, text_col)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each stays."""
    return exact_groups(documents(spark, base_dir))
