"""Ridge regression on gene presence for many groups at once.

A group is whatever a model is wanted for, such as a drug. One aggregate counts
how often genes occur together, per group and fold; every model, and the error of
every penalty on a fold it has not seen, follows from these counts. The number of
Spark jobs does not depend on the number of groups.

Counts grow with the square of the number of genes, not with the genomes. Genes
kept for a prevalence of at least ``p`` are at most 1/p times as many as an average
genome carries, so with one per cent a group has a few hundred of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrscope.operators.splits import hashed_rank

KEY = "assembly_accession"
# Carried by every genome; its weight is the intercept. No gene has this name.
EVERY = ""
# The model that has seen every fold.
ALL = -1
PENALTIES = (0.1, 1.0, 10.0, 100.0)


def _weights(together: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Weights for each of ``PENALTIES`` (rows); the first is the intercept."""
    n = together[0, 0]
    if not n:
        return np.zeros((len(PENALTIES), len(totals)))
    means = together[0, 1:] / n
    spread, axes = np.linalg.eigh(together[1:, 1:] - n * np.outer(means, means))
    aligned = axes.T @ (totals[1:] - means * totals[0])
    slopes = (aligned / (np.maximum(spread, 0) + np.array(PENALTIES)[:, None])) @ axes.T
    return np.column_stack([totals[0] / n - slopes @ means, slopes])


def fit_group(counts: pd.DataFrame) -> pd.DataFrame:
    """Weights of one group's models from its counts: one for each fold, which
    has not seen that fold, and one of all folds. A model's penalty is the one
    with the least error on those of its own folds that were left out in turn."""
    genes = np.unique(np.append(counts["a"], EVERY))
    folds = np.unique(counts["fold"])
    fold, a, b = np.searchsorted(folds, counts["fold"]), np.searchsorted(genes, counts["a"]), np.searchsorted(genes, counts["b"])
    together, totals, squares = np.zeros((len(folds), len(genes), len(genes))), np.zeros((len(folds), len(genes))), np.zeros(len(folds))
    together[fold, a, b] = together[fold, b, a] = counts["n"]
    own = a == b
    totals[fold[own], a[own]] = counts["total"][own]
    squares[fold[own & (a == 0)]] = counts["squares"][own & (a == 0)]
    out = []
    for unseen in [ALL, *range(len(folds))]:
        seen = [f for f in range(len(folds)) if f != unseen]
        errors = np.zeros(len(PENALTIES))
        for left_out in seen if len(seen) > 1 else []:
            rest = [f for f in seen if f != left_out]
            w = _weights(together[rest].sum(0), totals[rest].sum(0))
            errors += squares[left_out] - 2 * w @ totals[left_out] + np.einsum("ki,ij,kj->k", w, together[left_out], w)
        weights = _weights(together[seen].sum(0), totals[seen].sum(0))[np.argmin(errors)]
        out.append(pd.DataFrame({"group": counts["group"].iloc[0], "fold": ALL if unseen == ALL else int(folds[unseen]), "gene": genes, "weight": weights}))
    return pd.concat(out)


def grouped_predictions(measured: DataFrame, pairs: DataFrame, genomes: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """``group, assembly_accession, value, predicted`` for every group and genome.

    ``measured`` has ``group, assembly_accession, value``, one row per group and
    genome; ``pairs`` the genes that each genome carries. A measured genome is
    predicted by a model that has not seen its fold, any other by the model of
    all. Predictions are rounded to six decimals, so that genomes with equal
    genes get equal ones in whatever order their weights are added."""
    ranked = hashed_rank(measured, ["group"], seed, "folds")
    rows = ranked.select("group", KEY, "value", (F.col("_rank") % k).cast("int").alias("fold"))
    own = pairs.groupBy(KEY).agg(F.collect_set("gene").alias("genes"))
    genes = F.array_sort(F.concat(F.array(F.lit(EVERY)), F.coalesce("genes", F.array().cast("array<string>"))))
    counts = (rows.join(own, KEY, "left").select("group", "fold", "value", genes.alias("genes"))
              .select("group", "fold", "value", "genes", F.posexplode("genes").alias("at", "a"))
              .select("group", "fold", "value", "a", F.explode(F.slice("genes", F.col("at") + 1, F.size("genes"))).alias("b"))
              .groupBy("group", "fold", "a", "b").agg(F.count("*").alias("n"), F.sum("value").alias("total"), F.sum(F.col("value") * F.col("value")).alias("squares")))
    weights = counts.groupBy("group").applyInPandas(fit_group, "group string, fold int, gene string, weight double").checkpoint()
    # groups are a handful; they travel with each genome as one array
    groups = weights.select(F.array_sort(F.collect_set("group"))).scalar()
    every = genomes.select(KEY, F.explode(groups).alias("group")).join(rows, ["group", KEY], "left").withColumn("fold", F.coalesce("fold", F.lit(ALL)))
    told = every.join(pairs, KEY).join(weights, ["group", "fold", "gene"]).groupBy("group", KEY).agg(F.sum("weight").alias("told"))
    intercepts = weights.where(F.col("gene") == EVERY).select("group", "fold", F.col("weight").alias("intercept"))
    return (every.join(intercepts, ["group", "fold"]).join(told, ["group", KEY], "left")
            .select("group", KEY, "value", F.round(F.col("intercept") + F.coalesce("told", F.lit(0.0)), 6).alias("predicted")))
