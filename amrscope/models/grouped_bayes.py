"""Naive Bayes on gene presence for many groups at once.

A group is whatever a model is wanted for: a drug, or a way to split genomes
into training and test. All models come from the same two aggregates, counts of
genomes and of gene carriers per group, fold and class; the counts of a model
that must not see a fold are the group's counts less the fold's. The number of
Spark jobs does not depend on the number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrscope.operators.splits import hashed_rank

KEY = "assembly_accession"
# Carriers added to both classes, at the same rate, before rates are compared, so
# that rare genes say little. Of 0.5 to 40, held-out probabilities were best with 10.
PSEUDO_CARRIERS = 10.0
# The model that has seen every fold.
ALL = -1


def _less_own_fold(rows: DataFrame, by: list[str]) -> DataFrame:
    """Class counts (n0, n1) of everything but each fold, and of all folds
    together (fold -1)."""
    counts = rows.groupBy(*by, "fold").agg(F.count_if(F.col("y") == 0).alias("n0"), F.count_if(F.col("y") == 1).alias("n1"))
    whole = counts.groupBy(*by).agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"), F.collect_list(F.struct("fold", "n0", "n1")).alias("own"))
    own = F.concat("own", F.array(F.struct(F.lit(ALL).alias("fold"), F.lit(0).cast("bigint").alias("n0"), F.lit(0).cast("bigint").alias("n1"))))
    return whole.select(*by, "all0", "all1", F.explode(own).alias("f")).select(
        *by, F.col("f.fold").alias("fold"), (F.col("all0") - F.col("f.n0")).alias("n0"), (F.col("all1") - F.col("f.n1")).alias("n1"))


def _log_ratio(positive: Column, negative: Column) -> Column:
    return F.log(positive) - F.log(negative)


def gene_weights(labels: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(intercepts, weights) of every group's models: ``group, fold, intercept``
    and ``group, fold, gene, weight``. ``fold`` is the one a model has not seen.
    Where the genomes seen are all of one class, genes have no weight."""
    sizes = _less_own_fold(labels, ["group"]).withColumnsRenamed({"n0": "size0", "n1": "size1"})
    # a fold without a gene's carriers has no counts of its own for that gene
    carriers = labels.join(pairs, KEY)
    folds = sizes.groupBy("group").agg(F.collect_list("fold").alias("folds"))
    known = _less_own_fold(carriers, ["group", "gene"]).groupBy("group", "gene").agg(
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("n0", "n1")))).alias("seen"))
    counts = known.join(folds, "group").select("group", "gene", "seen", F.explode("folds").alias("fold")).select(
        "group", "gene", "fold", F.coalesce(F.try_element_at("seen", F.col("fold")), F.element_at("seen", F.lit(ALL))).alias("c"))
    pseudo = PSEUDO_CARRIERS / (F.col("size0") + F.col("size1"))
    rate = lambda k: (F.col(f"c.n{k}") / F.col(f"size{k}") + pseudo) / (1 + 2 * pseudo)
    present, absent = _log_ratio(rate(1), rate(0)), _log_ratio(1 - rate(1), 1 - rate(0))
    usable = counts.join(sizes.where("size0 > 0 and size1 > 0"), ["group", "fold"])
    weights = usable.select("group", "fold", "gene", (present - absent).alias("weight"), absent.alias("absent"))
    # what the absence of every gene says is the same for all genomes
    without = weights.groupBy("group", "fold").agg(F.sum("absent").alias("absent"))
    intercepts = sizes.join(without, ["group", "fold"], "left").select(
        "group", "fold", (_log_ratio(F.col("size1") + 0.5, F.col("size0") + 0.5) + F.coalesce("absent", F.lit(0.0))).alias("intercept"))
    return intercepts, weights.drop("absent")


def grouped_scores(labels: DataFrame, pairs: DataFrame, genomes: DataFrame | None = None) -> DataFrame:
    """``group, assembly_accession, y, fold, prob``: resistance probabilities.

    ``labels`` has ``group, assembly_accession, y, fold``, one row per group and
    genome; ``pairs`` the genes that each genome carries. A labelled genome is
    scored by the model that has not seen its fold. With ``genomes``, all others
    of these are scored for every group too, by the model of all its labels.
    """
    intercepts, weights = gene_weights(labels, pairs)
    rows = labels.select("group", KEY, "y", F.col("fold").cast("int").alias("fold"))
    if genomes is not None:
        # groups are a handful; they travel with each genome as one array
        groups = labels.select(F.array_sort(F.collect_set("group"))).scalar()
        every = genomes.select(KEY, F.explode(groups).alias("group"))
        rows = every.join(rows, ["group", KEY], "left").withColumn("fold", F.coalesce("fold", F.lit(ALL)))
    told = rows.join(pairs, KEY).join(weights, ["group", "fold", "gene"]).groupBy("group", KEY).agg(F.sum("weight").alias("told"))
    margin = F.col("intercept") + F.coalesce("told", F.lit(0.0))
    return (rows.join(intercepts, ["group", "fold"]).join(told, ["group", KEY], "left")
            .select("group", KEY, "y", "fold", (1 / (1 + F.exp(-margin))).alias("prob")))


def with_folds(labels: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """``labels`` (group, assembly_accession, y) with class-stratified folds."""
    ranked = hashed_rank(labels, ["group", "y"], seed, "folds")
    return ranked.select("group", KEY, "y", (F.col("_rank") % k).cast("int").alias("fold"))
