"""Mixing sources to target weights.

The mix holds a given share of all words. Each source's target follows its
weight but never exceeds a multiple of the source's own size; what is above is
shared again by weight. A document is then taken floor(rate) times, plus once
more with a probability equal to the rate's fraction, decided by a hash of its
id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEAT = 2
SEED = 17
# Sources up to this number travel to the documents; beyond, both sides shuffle.
BROADCAST_SOURCES = 10_000


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeat: int = MAX_REPEAT) -> DataFrame:
    """(source, source_size, target) from one row per source (source,
    source_size). Weights repeat over the sources in code point order, null
    last.

    Sources are capped in the order of size per weight: the k sources lowest
    in it are capped when the rest, sharing what is left, stay below their own
    caps."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    cap, weight = F.col("cap"), F.col("weight")
    ranked = (sizes.withColumn("place", (F.row_number().over(by_name) - 1) % len(weights))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") + 1).cast("int")))
              .withColumn("cap", max_repeat * F.col("source_size")))
    below = Window.orderBy(cap / weight, F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (ranked.withColumn("total", share * F.sum("source_size").over(everything))
              .withColumn("left", F.col("total") - F.coalesce(F.sum(cap).over(below), F.lit(0)))
              .withColumn("rest", F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(below), F.lit(0)))
              .withColumn("level", F.col("left") / F.col("rest"))
              # the first source in this order that is not capped has the highest such level
              .withColumn("level", F.max(F.when(F.col("level") * weight <= cap, F.col("level"))).over(everything)))
    target = F.least(cap.cast("double"), F.coalesce(F.col("level") * weight, cap.cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                max_repeat: int = MAX_REPEAT, seed: int = SEED) -> DataFrame:
    """The documents with all their columns in a struct ``document``, and
    ``size`` (words), ``source_size``, ``target`` and ``copies``. Documents
    without words are taken like others of their source; a source without any
    words gets no copies."""
    sized = docs.select(F.struct("*").alias("document"), F.col("source").cast("string").alias("source"),
                        word_count("text").alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeat).withColumnRenamed("source", "of_source").persist()
    small = targets.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    rate = F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(float(max_repeat))), F.lit(0.0))
    # 53 bits of a hash, as a number from 0 up to 1
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id"), 11) / F.lit(float(1 << 53))
    return (sized.join(F.broadcast(targets) if small else targets, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("rate", rate)
            .withColumn("copies", (F.floor("rate") + (drawn < F.col("rate") - F.floor("rate")).cast("long")))
            .select("document", "size", "source_size", "target", "copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it, with its own columns."""
    return (mixed.where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("document.*"))
