"""The documents table and intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.session import fresh_dir
from gustline.sources.tables import read_table


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Costly columns are then computed once however often they are used, a lost
    executor loses nothing, and the planner knows the table's size, so it
    broadcasts the table only where that is small.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_name(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """What tells a document from others even where ids are null or repeated:
    its id and a hash of its text.  Names sort by id, null last."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                    F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
                    .alias("text_sha256"))


def one_row_each(docs: DataFrame, names: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each ``row_name`` in column ``name`` of ``names``."""
    rows = docs.select(row_name(id_col, text_col).alias("name"), F.struct("*").alias("row"))
    return (rows.join(names.select("name").distinct(), "name", "left_semi")
            .dropDuplicates(["name"]).select("row.*"))
