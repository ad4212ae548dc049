"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixed corpus.  The rate that reaches it,
target characters over present ones, is the mean of a Poisson distribution,
and each document is repeated as often as that distribution, inverted at a
number hashed from the document's id and text, says.  Expected shares are exact, copies
need no coordination, and a rerun draws the same corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.tables import documents, written


def source_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                 weights: dict[str, float] | None = None, flatten: float = 0.5) -> DataFrame:
    """``(source, target_share, rate)`` per source of ``docs``, null included.

    ``weights`` are target shares, made to sum to 1; a source without one gets
    none.  By default a source's share is its present one to the power
    ``flatten``: 1 keeps the mix, 0 makes all sources equal.  A document's size
    is its characters plus one, so empty texts count too.
    """
    size = F.length(F.coalesce(F.col(text_col), F.lit(""))) + 1
    present = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("size"))
    if weights is None:
        wanted = F.pow("size", F.lit(flatten))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        wanted = (F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("source")), F.lit(0.0))
                  if pairs else F.lit(0.0)).cast("double")
    present = present.withColumn("wanted", wanted)
    total = present.agg(F.sum("size").alias("all_size"), F.sum("wanted").alias("all_wanted"))
    share = F.when(F.col("all_wanted") > 0, F.col("wanted") / F.col("all_wanted")).otherwise(0.0)
    return (present.join(total, F.lit(True)).withColumn("target_share", share)
            .select("source", "target_share",
                    (F.col("target_share") * F.col("all_size") / F.col("size")).alias("rate")))


def with_poisson_steps(rates: DataFrame) -> DataFrame:
    """Adds ``steps``: the Poisson distribution function of ``rate`` at 0, 1, 2
    and on, to where what is left is far below what a double can tell."""
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 24).cast("int")
    so_far = Window.partitionBy("source").orderBy("k")
    log_p = (-F.col("rate") + F.when(F.col("k") == 0, 0.0).otherwise(F.col("k") * F.ln("rate"))
             - F.sum(F.ln(F.greatest(F.col("k"), F.lit(1)))).over(so_far))
    return (rates.withColumn("k", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("p", F.when(F.col("rate") > 0, F.exp(log_p))
                        .otherwise((F.col("k") == 0).cast("double")))
            .withColumn("step", F.sum("p").over(so_far))
            .groupBy("source", "target_share", "rate")
            .agg(F.sort_array(F.collect_list("step")).alias("steps")))


def uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) hashed from ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``docs`` repeated towards the sources' target shares, in random order.

    Keeps the columns of ``docs`` and adds ``copy`` (from 1), ``target_share``
    and ``rate`` of its source; columns of ``docs`` with these names give way.
    Documents drawn zero times are absent.  Rows with the same id and text are
    drawn alike; null sources form a source of their own, which ``weights`` cannot name.
    An empty table gives an empty result.
    """
    added = ["copy", "target_share", "rate"]
    rates = written(with_poisson_steps(
        source_rates(docs, source_col, text_col, weights, flatten)), "source-rates")
    times = F.size(F.filter("steps", lambda step: step <= F.col("draw")))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c not in added]).alias("doc"),
                       F.xxhash64(id_col, text_col).alias("name"),
                       F.col(source_col).alias("doc_source"))
    drawn = (rows.withColumn("draw", uniform(seed, F.col("name")))
             .join(rates, F.col("doc_source").eqNullSafe(F.col("source")))
             .withColumn("times", times).where("times > 0")
             .select("doc", "name", "target_share", "rate",
                     F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")))
    return (drawn.withColumn("place", F.xxhash64(F.lit(seed), F.lit("place"), "name", "copy"))
            .repartition("place").sortWithinPartitions("place")
            .select("doc.*", *added))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents with source shares drawn halfway towards equal."""
    return mix_sources(documents(spark, base_dir))
