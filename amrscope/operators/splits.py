"""Deterministic stratified splits, folds, group/temporal/attribute splits,
sample weights and feature scaling.

A genome's place in a split depends only on the seed and its accession:
each genome gets a seeded 64-bit hash, and its rank within its class by
that hash is computed with bucketed running counts (see
:mod:`amrscope.operators.ordering`), so a class is never one task and row
order or partitioning cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrscope.operators.ordering import hash_bucket, preceding_sums

KEY = "assembly_accession"


def hashed_rank(df: DataFrame, by: Sequence[str], seed: int, salt: str, key: str = KEY) -> DataFrame:
    """Add ``_rank`` (0-based position by seeded hash within ``by``) and
    ``_size`` (rows in the ``by`` group)."""
    by = list(by) or ["_all"]
    work = df if "_all" not in by else df.withColumn("_all", F.lit(0))
    work = work.withColumn("_h", F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))).withColumn("_one", F.lit(1))
    ranked = preceding_sums(work, by, ["_h", key], ["_one"], hash_bucket(F.col("_h")))
    out = ranked.withColumnRenamed("_one_before", "_rank").withColumnRenamed("_one_total", "_size")
    return out.drop("_h", "_one", *(["_all"] if "_all" in by else []))


def _quota(frac: float):
    """Rows of a group of ``_size`` that are drawn: frac x size, rounded."""
    return F.floor(F.col("_size") * F.lit(frac) + F.lit(0.5))


def stratified_holdout(matrix: DataFrame, frac: float = 0.2, seed: int = 42, label: str = "y") -> DataFrame:
    """Split genomes into 'held_out' and 'pool', class-proportionally."""
    r = hashed_rank(matrix.select(KEY, label), [label], seed, "holdout")
    split = F.when(F.col("_rank") < _quota(frac), F.lit("held_out")).otherwise(F.lit("pool"))
    return r.select(KEY, F.col(label).alias("y"), split.alias("split"))


def benchmark_subset(pool: DataFrame, subset: float = 0.6, train: float = 0.7, seed: int = 42,
                     label: str = "y") -> DataFrame:
    """Stratified subset of the pool, split into stratified train and test."""
    first = hashed_rank(pool.select(KEY, label), [label], seed, "subset")
    chosen = first.filter(F.col("_rank") < _quota(subset)).select(KEY, label)
    second = hashed_rank(chosen, [label], seed, "train")
    part = F.when(F.col("_rank") < _quota(train), F.lit("train")).otherwise(F.lit("test"))
    return second.select(KEY, F.col(label).alias("y"), part.alias("part"))


def stratified_folds(matrix: DataFrame, k: int = 5, seed: int = 42, label: str = "y",
                     salt: str = "folds") -> DataFrame:
    """Fold 0..k-1 per genome; within a class fold sizes differ by at most 1."""
    r = hashed_rank(matrix.select(KEY, label), [label], seed, salt)
    return r.select(KEY, F.col(label).alias("y"), (F.col("_rank") % k).cast("int").alias("fold"))


def genome_attribute(links: DataFrame, ast: DataFrame, column: str) -> DataFrame:
    """Smallest value of an isolate attribute over the isolates linked to
    each genome (NULL when none is known)."""
    vals = ast.select("biosample", F.col(column).alias("value"))
    return (links.join(vals, on="biosample", how="inner")
                 .groupBy(KEY).agg(F.min("value").alias("value")))


def group_split(matrix: DataFrame, groups: DataFrame, frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Whole groups to 'train' or 'test': a group is 'test' when a seeded hash
    of its value falls into the first ``frac`` of the range, so a group's side
    never depends on which other groups there are.  A NULL group value is a
    group of its own."""
    rows = matrix.select(KEY, "y").join(groups, on=KEY, how="left")
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.lit("groups"), F.coalesce(F.col("value"), F.lit("\u0000null"))), F.lit(1_000_000))
    side = F.when(drawn < frac * 1_000_000, F.lit("test")).otherwise(F.lit("train"))
    return rows.select(KEY, F.col("value").alias("group_value"), "y", side.alias("split"))


def temporal_split(matrix: DataFrame, links: DataFrame, ast: DataFrame, cutoff: int = 2022) -> DataFrame:
    """'train' up to the cutoff year of the earliest collection date of the
    genome's isolates, 'test' after, 'unknown' without a date."""
    dates = ast.select("biosample", "collection_date").filter(F.col("collection_date").isNotNull())
    first = (links.join(dates, on="biosample", how="inner")
                  .groupBy(KEY).agg(F.year(F.min("collection_date")).alias("year")))
    rows = matrix.select(KEY, "y").join(first, on=KEY, how="left")
    split = (F.when(F.col("year").isNull(), F.lit("unknown"))
              .when(F.col("year") <= cutoff, F.lit("train")).otherwise(F.lit("test")))
    return rows.select(KEY, F.col("year").cast("int").alias("year"), "y", split.alias("split"))


def attribute_split(matrix: DataFrame, attribute: DataFrame, values: Sequence[str]) -> DataFrame:
    """Genomes whose attribute is one of ``values`` are 'test', others 'train'."""
    rows = matrix.select(KEY, "y").join(attribute, on=KEY, how="left")
    split = F.when(F.col("value").isin(list(values)), F.lit("test")).otherwise(F.lit("train"))
    return rows.select(KEY, F.col("value").alias("attribute_value"), "y", split.alias("split"))


WEIGHT_MODES = ("none", "pos_weight", "balanced")


def class_weights(matrix: DataFrame, modes: Sequence[str] = WEIGHT_MODES) -> DataFrame:
    """One sample weight per genome and mode.

    none: 1.  pos_weight: positives get round(neg/pos, 4), negatives 1.
    balanced: n / (2 x size of the genome's class).
    """
    pos = matrix.select(F.count_if(F.col("y") == 1).cast("double")).scalar()
    neg = matrix.select(F.count_if(F.col("y") == 0).cast("double")).scalar()
    rows = matrix.select(KEY, "y")
    exprs = {
        "none": F.lit(1.0),
        "pos_weight": F.when(F.col("y") == 1, F.bround(F.try_divide(neg, pos), 4)).otherwise(F.lit(1.0)),
        "balanced": (pos + neg) / (F.lit(2.0) * F.when(F.col("y") == 1, pos).otherwise(neg)),
    }
    per_mode = F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), exprs[m].alias("weight")) for m in modes]))
    return rows.select(KEY, "y", per_mode.alias("w")).select(KEY, "w.mode", "y", "w.weight")


def feature_scaling(train: DataFrame, genes: DataFrame) -> DataFrame:
    """Per-gene mean and population sd of 0/1 presence over training genomes
    (scale = sd, or 1 when sd is 0).  Computed from presence counts, so the
    dense matrix is never formed."""
    n_train = train.select(F.count(F.lit(1))).scalar()
    present = (train.select(F.explode("features").alias("gene"))
                    .groupBy("gene").agg(F.count(F.lit(1)).alias("k")))
    rows = genes.select("gene").distinct().join(present, on="gene", how="left")
    mean = F.coalesce(F.col("k"), F.lit(0)).cast("double") / F.col("n_train")
    sd = F.sqrt(F.greatest(mean - mean * mean, F.lit(0.0)))
    out = rows.select("gene", "k", F.lit(n_train).cast("bigint").alias("n_train"))
    out = out.select("gene", "n_train", F.when(F.col("n_train") > 0, mean).alias("mean"),
                     F.when(F.col("n_train") > 0, sd).alias("sd"))
    return out.withColumn("scale", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")))
