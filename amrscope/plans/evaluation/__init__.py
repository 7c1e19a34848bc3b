"""Evaluation jobs over scored predictions of benchmarked models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.operators import evaluation as ev
from amrscope.sources.tables import read_table


def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "predictions")


def binary_metrics(spark: SparkSession, base_dir: str, vme_limit: float = ev.VME_LIMIT,
                   me_limit: float = ev.ME_LIMIT) -> DataFrame:
    """Confusion counts, clinical metrics and error gates per model, drug and fold."""
    return ev.binary_metrics(_predictions(spark, base_dir), vme_limit=vme_limit, me_limit=me_limit)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC per model, drug and fold."""
    return ev.roc_auc(_predictions(spark, base_dir))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics at 100 thresholds per model and drug."""
    return ev.threshold_sweep(_predictions(spark, base_dir))


def pick_threshold(spark: SparkSession, base_dir: str, target: float = ev.VME_LIMIT) -> DataFrame:
    """Operating threshold per model and drug."""
    return ev.pick_threshold(threshold_sweep(spark, base_dir), target=target)


def cv_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated means and sds of seven metrics per model and drug."""
    return ev.cv_summary(_predictions(spark, base_dir))


def leaderboard(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top models per drug by mean AUC."""
    return ev.leaderboard(cv_summary(spark, base_dir), n)


def best_model_per_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best model of each drug by mean AUC."""
    return leaderboard(spark, base_dir, 1).select("antibiotic", "model_name", "auc_mean")


def rank_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution per drug."""
    return ev.rank_attributions(read_table(spark, base_dir, "attributions")).select(
        "antibiotic", "gene", "n", "mean_abs", "mean", "std", "rank")


def dummy_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority-class baseline scores per fold."""
    return ev.dummy_baseline(_predictions(spark, base_dir))


def fold_of(spark: SparkSession, base_dir: str, drug: str, model: str = "logistic_l2") -> DataFrame:
    """The cross-validation fold of each genome for one drug, from the
    predictions of a reference model."""
    return (_predictions(spark, base_dir)
            .filter((F.col("antibiotic") == drug) & (F.col("model_name") == model))
            .groupBy("assembly_accession").agg(F.min("fold").alias("fold")))
