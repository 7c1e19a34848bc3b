"""Modelling jobs: fit classifier families on one drug's genome x gene
table, benchmark them, compare feature sets, and predict by nearest
genomes.

Every job draws its rows from the drug's feature table
(:func:`amrscope.plans.genomes.build_feature_matrix`) and its seeded
train/test split (:func:`amrscope.plans.splits.benchmark_subset`); models
are fitted on training genomes only.  Side outputs (score tables, feature
importances, saved models) go below :func:`amrscope.session.output_path`.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from amrscope.operators import genes, splits as sp
from amrscope.plans.cohort import attach_assemblies, class_drugs
from amrscope.plans.evaluation import fold_of
from amrscope.plans.genomes import (build_feature_matrix, feature_table, gene_prevalence, presence_pairs,
                                    searched_genomes)
from amrscope.plans.splits import benchmark_subset
from amrscope.session import fresh_path, output_path
from amrscope.operators import evaluation as ev
from amrscope.operators import labels as lab
from amrscope.operators.evaluation import metric_columns

DRUG = "tobraxin"


def kept_vocabulary(spark: SparkSession, base_dir: str, lo: float | None = 0.01,
                    hi: float | None = 0.99) -> list[str]:
    """The kept genes (prevalence over all genomes), sorted: the feature order."""
    prev = gene_prevalence(spark, base_dir, lo, hi)
    return [r.gene for r in prev.filter(F.col("kept")).select("gene").orderBy("gene").collect()]


# ------------------------------------------------------------ neighbours


# ----------------------------------------------------------- benchmarks

CONCURRENT_GROUPS = 4


FEATURE_SETS = (("prev_05_95", 0.05, 0.95), ("prev_01_99", 0.01, 0.99), ("all_genes", None, None))
WEIGHTINGS = ("none", "pos_weight", "balanced")


# ------------------------------------------------------- boosted-tree search

OUTER_K = 5
INNER_K = 3
SEARCH_MODEL = "tuned_boosting"


TRIAL_COLUMNS = ("trial int, params map<string,double>, objective double, mean_auc double, "
                 "mean_vme double, pruned boolean, best boolean")


FINAL_COLUMNS = ("n_genomes", "n_features", "threshold", "auc", "macro_f1", "vme_pct", "me_pct",
                 "vme_pass", "me_pass")
